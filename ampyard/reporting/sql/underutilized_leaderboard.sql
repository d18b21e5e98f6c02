-- Stations below 20% mean utilization, least used first.
select
    station_id, station_name, city_key, total_sessions, avg_utilization,
    row_number() over (order by avg_utilization, station_id) as position,
    row_number() over (partition by city_key order by avg_utilization, station_id) as city_position
from station_demand_summary
where avg_utilization < 0.2
