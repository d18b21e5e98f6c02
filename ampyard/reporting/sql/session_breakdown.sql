-- The session measures by region, charger class and month, which is the job's default grouping.
select
    region,
    charger_class,
    date_trunc('month', session_date)::date as month,
    count(distinct session_id) as total_sessions,
    count(distinct station_id) as active_stations,
    sum(energy_kwh)::decimal(18, 2) as total_energy_kwh,
    sum(cost_eur)::decimal(18, 2) as total_revenue_eur,
    total_energy_kwh / nullif(total_sessions, 0) as avg_session_energy_kwh,
    sum(duration_min) / count(duration_min) as avg_duration_min,
    total_revenue_eur / nullif(total_energy_kwh, 0) as avg_price_eur_per_kwh,
    count(distinct session_id) filter (is_weekend) / nullif(total_sessions, 0) as weekend_share,
    total_sessions / nullif(active_stations, 0) as sessions_per_station
from fct_charging_sessions
left join dim_date on date_day = session_date
group by 1, 2, 3
