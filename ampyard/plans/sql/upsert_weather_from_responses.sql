-- The weather after each city-day's newest answer has replaced or added it, with gaps filled anew.
with newest as (
    select *
    from extract_weather_from_responses
    qualify row_number() over (
        partition by city_key, date order by fetched_at desc, response_id desc, position desc
    ) = 1
),
merged as (
    select *, 'kept' as action from weather_readings anti join newest using (city_key, date)
    union all
    select
        city_key,
        date,
        try_cast(n.temp_avg_c::varchar as decimal(5, 1)),
        try_cast(n.precipitation_mm::varchar as decimal(6, 1)),
        source,
        if(data_source is null, 'inserted', 'updated')
    from newest n
    left join weather_readings using (city_key, date)
),
numbered as (select *, row_number() over (partition by city_key order by date) as step from merged),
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
    r.data_source,
    r.action
from numbered r
asof left join known b on b.city_key = r.city_key and b.step <= r.step
asof left join known a on a.city_key = r.city_key and a.step >= r.step
