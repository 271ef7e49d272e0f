select m.month, l.landed_layout, coalesce(k.n, 0)::bigint as n_archive_keys,
       case when l.landed_layout is not null then 'landed' when coalesce(k.n, 0) > 0 then 'pending' else 'missing' end
           as status
from (select strftime(range, '%Y%m') as month from range(date '2019-01-01', date '2025-01-01', interval 1 month)) m
left join (select file_name, min(layout) as landed_layout from landed_files group by file_name) l
  on l.file_name = 'JC-' || m.month || '.csv'
left join (select month, count(*) as n from select_archives group by month) k using (month)
