select p.payload_id,
    p.daily.time[i] as time,
    p.daily.temperature_2m_max[i] as temperature_2m_max,
    p.daily.temperature_2m_min[i] as temperature_2m_min,
    p.daily.precipitation_sum[i] as precipitation_sum,
    p.daily.snowfall_sum[i] as snowfall_sum,
    p.daily.wind_speed_10m_max[i] as wind_speed_10m_max
from weather_payloads p, range(1, len(p.daily.time) + 1) positions(i)
