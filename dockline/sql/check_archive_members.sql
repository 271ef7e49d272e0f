select month, key, n_csv_members,
       case when n_csv_members = 1 then csvs[1].name end as csv_member,
       n_csv_members = 1 as ok
from (
    select p.month, p.key,
           list_filter(a.members, lambda m: ends_with(m.name, '.csv') and not starts_with(m.name, '__MACOSX')) as csvs,
           len(list_filter(a.members, lambda m: ends_with(m.name, '.csv') and not starts_with(m.name, '__MACOSX')))::int
               as n_csv_members
    from pending_archives p join trip_archives a using (key)
)
