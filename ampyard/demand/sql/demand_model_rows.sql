-- The city-days that the demand models can use.
select
    city_key,
    date,
    sessions_count,
    temp_avg_c,
    greatest(10 - temp_avg_c, 0)::decimal(6, 1) as cold_deg,
    coalesce(precipitation_mm, 0)::decimal(6, 1) as precipitation_mm,
    congestion_index,
    is_weekend::int as is_weekend
from city_daily_demand
where columns(['temp_avg_c', 'congestion_index', 'is_weekend']) is not null
