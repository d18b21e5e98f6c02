-- The rows of each silver table per day.
select
    'charging_sessions' as table_name,
    session_date as day,
    count(*) as row_count,
    sum(energy_kwh)::decimal(18, 2) as total_energy_kwh,
    sum(cost_eur)::decimal(18, 2) as total_revenue_eur
from clean_sessions
group by session_date
union all select 'weather', date, count(*), null, null from clean_weather group by date
union all select 'stations', null, count(*), null, null from clean_stations
