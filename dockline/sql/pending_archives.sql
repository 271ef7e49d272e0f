select month, min(key) as key
from select_archives s
where not exists (select 1 from landed_files l where l.file_name = 'JC-' || s.month || '.csv')
group by month
