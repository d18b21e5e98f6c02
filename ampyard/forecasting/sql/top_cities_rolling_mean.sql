-- The rolling mean over seven rows for the two busiest cities.
with leaders as (
    select city_key, (row_number() over (order by sum(sessions_count) desc, city_key))::int as city_rank
    from city_daily_demand
    group by city_key
    qualify city_rank <= 2
)
select
    city_key, date, city_name, city_rank, sessions_count,
    if(count(*) over week = 7, avg(sessions_count) over week, null) as rolling_mean_7
from city_daily_demand
join leaders using (city_key)
window week as (partition by city_key order by date rows 6 preceding)
