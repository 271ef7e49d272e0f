select weather_date, temp_max_c, temp_min_c, precip_mm, snowfall_cm, wind_max_kmh, payload_id from (
    select p.daily.time[i]::date as weather_date,
           p.daily.temperature_2m_max[i] as temp_max_c,
           p.daily.temperature_2m_min[i] as temp_min_c,
           p.daily.precipitation_sum[i] as precip_mm,
           p.daily.snowfall_sum[i] as snowfall_cm,
           p.daily.wind_speed_10m_max[i] as wind_max_kmh,
           p.payload_id,
           row_number() over (partition by p.daily.time[i]::date order by p.fetched_at desc, p.payload_id desc) as rn
    from weather_payloads p, range(1, len(p.daily.time) + 1) positions(i)
) where rn = 1
