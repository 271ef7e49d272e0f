select key, substr(key, 4, 6) as month
from trip_archives
where starts_with(key, 'JC-') and ends_with(key, '.zip')
  and substr(key, 4, 4) in ('2019', '2020', '2021', '2022', '2023', '2024')
