-- One typed reading per city and valid date, temperatures not yet filled.
select distinct
    city_key,
    try_cast(date as date) as date,
    try_cast(temp_avg_c::varchar as decimal(5, 1)) as temp_avg_c,
    try_cast(precipitation_mm::varchar as decimal(6, 1)) as precipitation_mm,
    source as data_source
from weather_raw
where try_cast(weather_raw.date as date)::varchar = weather_raw.date
