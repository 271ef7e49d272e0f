select month, key, layout,
       case when layout is not null then 'trips/' || layout || '/JC-' || month || '.csv' end as dest_file
from (
    select c.month, c.key,
           case when list_contains(f, 'tripduration') then 'legacy'
                when list_contains(f, 'ride_id') then 'current' end as layout
    from (
        select p.month, p.key,
               string_split(regexp_replace(replace(m.header, '"', ''), '^\s+|\s+$', '', 'g'), ',') as f
        from pending_archives p
        join trip_archives a using (key),
        unnest(list_filter(a.members, lambda m: ends_with(m.name, '.csv') and not starts_with(m.name, '__MACOSX'))) t(m)
        where len(list_filter(a.members, lambda m: ends_with(m.name, '.csv') and not starts_with(m.name, '__MACOSX'))) = 1
    ) c
)
