-- Daily utilization per city with that day's anomalies.
select
    city_key,
    session_date,
    count(*) as stations,
    sum(points) / (10000 * count(*)) as avg_utilization,
    count(z_utilization) as anomalies,
    max(abs(z_utilization)) as max_abs_z
from station_day_points
left join utilization_anomalies using (station_id, session_date)
group by all
