-- Readings with missing temperatures carried forward.
select
    * replace (last_value(temp_avg_c ignore nulls) over so_far as temp_avg_c),
    r.temp_avg_c is null and count(r.temp_avg_c) over so_far > 0 as was_filled
from weather_readings r
window so_far as (partition by city_key order by date)
