-- The baselines' errors per city and origin.
with scales as (
    select a.city_key, nullif(avg(abs(a.sessions_count - b.sessions_count)), 0) as scale
    from city_daily_series a
    join city_daily_series b on b.city_key = a.city_key and b.day_no = a.day_no - 7
    group by all
)
select
    city_key,
    origin,
    model,
    sum(abs(forecast_sessions - sessions_count)) as abs_err,
    sum(sessions_count)::bigint as actual_sum,
    abs_err / 30 as mae,
    mae / scale as mase
from baseline_projections
join city_daily_series using (city_key, date)
join scales using (city_key)
group by city_key, origin, model, scale
