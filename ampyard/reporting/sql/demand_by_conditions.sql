-- Daily sessions by band of temperature and of congestion, also relative to the cities' own means.
with days as (
    select *, avg(sessions_count) over (partition by city_key) as usual from city_daily_demand
),
banded as (
    select 'temp_avg_c' as condition, floor(temp_avg_c / 5)::int * 5 as band_from, sessions_count, usual
    from days
    union all
    select 'congestion_index', floor(congestion_index / 10)::int * 10, sessions_count, usual
    from days
)
select
    condition,
    band_from,
    count(*) as city_days,
    avg(sessions_count) as avg_sessions,
    sum(sessions_count) / nullif(sum(usual), 0) as demand_index
from banded
where band_from is not null
group by all
