-- Utilization measures per city and month.
select
    city_key,
    date_trunc('month', session_date)::date as month,
    sum(points) / (10000 * count(*)) as avg_utilization,
    max(utilization_rate) as peak_utilization,
    count(distinct station_id) as active_stations,
    count(distinct station_id) filter (utilization_rate < 0.2) as underutilized_stations
from station_day_points
group by all
