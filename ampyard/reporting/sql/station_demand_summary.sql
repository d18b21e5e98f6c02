-- Every station with its total sessions and mean utilization.
select
    station_id, d.city_key, d.city_name, station_name, operator, latitude, longitude, power_kw, num_connectors,
    ifnull(used.sessions, 0) as total_sessions,
    ifnull(used.rate, 0) as avg_utilization
from dim_station d
left join (
    select station_id, sum(sessions_count)::bigint as sessions, sum(points) / (10000 * count(*)) as rate
    from station_day_points
    group by all
) used using (station_id)
