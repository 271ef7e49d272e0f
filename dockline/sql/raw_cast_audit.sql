with cols as (
    select 'legacy_rides' as table_name, c.column_name, c.value, c.kind
    from legacy_rides,
    unnest([
        {'column_name': 'starttime', 'value': starttime, 'kind': 'timestamp'},
        {'column_name': 'stoptime', 'value': stoptime, 'kind': 'timestamp'},
        {'column_name': 'start_station_latitude', 'value': start_station_latitude, 'kind': 'double'},
        {'column_name': 'start_station_longitude', 'value': start_station_longitude, 'kind': 'double'},
        {'column_name': 'end_station_latitude', 'value': end_station_latitude, 'kind': 'double'},
        {'column_name': 'end_station_longitude', 'value': end_station_longitude, 'kind': 'double'}
    ]) t(c)
    union all
    select 'current_rides', c.column_name, c.value, c.kind
    from current_rides,
    unnest([
        {'column_name': 'started_at', 'value': started_at, 'kind': 'timestamp'},
        {'column_name': 'ended_at', 'value': ended_at, 'kind': 'timestamp'},
        {'column_name': 'start_lat', 'value': start_lat, 'kind': 'double'},
        {'column_name': 'start_lng', 'value': start_lng, 'kind': 'double'},
        {'column_name': 'end_lat', 'value': end_lat, 'kind': 'double'},
        {'column_name': 'end_lng', 'value': end_lng, 'kind': 'double'}
    ]) t(c)
)
select table_name, column_name, count(*)::bigint as n_rows,
       count(*) filter (where value is null)::bigint as n_null,
       count(*) filter (where value is not null and trim(value) = '')::bigint as n_blank,
       count(*) filter (where value is not null and trim(value) <> '' and not (
           case kind
               when 'timestamp' then regexp_full_match(trim(value), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                                     and try_cast(trim(value) as timestamp) is not null
               else regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           end))::bigint as n_bad
from cols
group by 1, 2
