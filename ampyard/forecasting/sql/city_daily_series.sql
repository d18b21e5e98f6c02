-- Every day between a city's first and last, with 0 for a missing one.
with spans as (select city_key, min(date) as first_date, max(date) - min(date) as span from city_daily_demand group by all),
days as (select city_key, first_date, unnest(generate_series(0, span))::int as elapsed from spans)
select
    days.city_key,
    first_date + elapsed as date,
    elapsed + 1 as day_no,
    coalesce(d.sessions_count, 0) as sessions_count,
    d.sessions_count is null as was_missing
from days
left join city_daily_demand d on d.city_key = days.city_key and d.date = first_date + elapsed
