with members as (
    select a.key, m.name as member,
           string_split(regexp_replace(replace(m.header, '"', ''), '^\s+|\s+$', '', 'g'), ',') as f
    from trip_archives a,
    unnest(list_filter(a.members, lambda m: ends_with(m.name, '.csv') and not starts_with(m.name, '__MACOSX'))) t(m)
),
typed as (
    select *,
        case when list_contains(f, 'tripduration') then 'legacy' when list_contains(f, 'ride_id') then 'current' end as layout,
        case when list_contains(f, 'tripduration') then
                ['tripduration', 'starttime', 'stoptime', 'start station id', 'start station name',
                 'start station latitude', 'start station longitude', 'end station id', 'end station name',
                 'end station latitude', 'end station longitude', 'bikeid', 'usertype', 'birth year', 'gender']
             when list_contains(f, 'ride_id') then
                ['ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name', 'start_station_id',
                 'end_station_name', 'end_station_id', 'start_lat', 'start_lng', 'end_lat', 'end_lng', 'member_casual']
        end as expected
    from members
)
select key, member, layout,
       case when layout is not null then list_sort(list_filter(expected, lambda c: not list_contains(f, c))) end
           as missing_columns,
       case when layout is not null then
           list_filter(f, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda c: list_contains(f, c))
       end as order_differs
from typed
