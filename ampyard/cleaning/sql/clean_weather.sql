-- Readings with missing temperatures interpolated by row position, in tenths of a degree.
with numbered as (
    select *, row_number() over (partition by city_key order by date) as step from weather_readings
),
known as (
    select city_key, step, (temp_avg_c * 10)::bigint as tenths from numbered where temp_avg_c is not null
)
select
    r.city_key,
    r.date,
    (coalesce(
        round((b.tenths * (a.step - r.step) + a.tenths * (r.step - b.step)) / nullif(a.step - b.step, 0)),
        b.tenths,
        a.tenths
    )::bigint * 0.1)::decimal(5, 1) as temp_avg_c,
    r.precipitation_mm,
    r.data_source
from numbered r
asof left join known b on b.city_key = r.city_key and b.step <= r.step
asof left join known a on a.city_key = r.city_key and a.step >= r.step
