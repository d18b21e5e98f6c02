-- Each city-day's sessions that were ingested by 00:15 the next day, and the count of the others.
select
    city_key,
    session_date,
    count(*) filter (on_time) as sessions_count,
    coalesce(sum(energy_kwh) filter (on_time), 0)::decimal(18, 2) as total_energy_kwh,
    coalesce(sum(cost_eur) filter (on_time), 0)::decimal(18, 2) as total_revenue_eur,
    count(*) filter (not on_time) as late_sessions
from (select * exclude (city_key), ingested_at < session_date + interval 1455 minute as on_time from ingested_sessions)
left join clean_stations using (station_id)
group by all
