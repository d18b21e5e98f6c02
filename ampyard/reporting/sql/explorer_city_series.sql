-- Each city's daily values as lists along the days that any city has.
with grid as (
    select city_key, unnest((select list(distinct date) from city_daily_demand)) as date
    from city_daily_demand
    group by city_key
),
filled as (
    select
        *,
        coalesce(last(temp_avg_c ignore nulls) over earlier, last(temp_avg_c ignore nulls) over later) as temp,
        coalesce(last(congestion_index ignore nulls) over earlier, last(congestion_index ignore nulls) over later)
            as traffic
    from grid
    left join city_daily_demand using (city_key, date)
    window earlier as (partition by city_key order by date), later as (partition by city_key order by date desc)
)
select
    city_key,
    list(date order by date) as days,
    list(coalesce(sessions_count, 0) order by date) as sessions,
    list(round(coalesce(total_energy_kwh, 0), 1)::double order by date) as energy_kwh,
    list(round(coalesce(total_revenue_eur, 0), 1)::double order by date) as revenue_eur,
    list(temp::double order by date) as temp_c,
    list(coalesce(precipitation_mm, 0)::double order by date) as precipitation_mm,
    list(traffic::double order by date) as congestion
from filled
group by all
