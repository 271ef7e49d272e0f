select
    time::date as weather_date,
    temperature_2m_max as temp_max_c,
    temperature_2m_min as temp_min_c,
    precipitation_sum as precip_mm,
    snowfall_sum as snowfall_cm,
    wind_speed_10m_max as wind_max_kmh
from land_weather
