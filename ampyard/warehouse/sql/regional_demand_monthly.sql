-- Demand per country, city and month.
select
    country_code,
    city_key,
    date_trunc('month', session_date)::date as month,
    count(*) as sessions_count,
    sum(energy_kwh)::decimal(18, 2) as total_energy_kwh,
    sum(cost_eur)::decimal(18, 2) as total_revenue_eur,
    round((sum(energy_kwh) * 100)::bigint / count(energy_kwh)) / 100 as avg_energy_kwh_per_session,
    round((sum(duration_min) * 10)::bigint / count(*)) / 10 as avg_duration_min,
    count(distinct station_id) as active_stations
from fct_charging_sessions
group by all
