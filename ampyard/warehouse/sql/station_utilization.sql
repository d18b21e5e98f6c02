-- Per station and day, the share of connector time spent charging.
with days as (
    select
        station_id,
        session_date,
        count(*) as sessions_count,
        sum(energy_kwh)::decimal(18, 2) as total_energy_kwh,
        sum(cost_eur)::decimal(18, 2) as total_revenue_eur,
        (sum(duration_min) * 10)::bigint as tenths
    from clean_sessions
    group by all
)
select
    station_id, city_key, city_name, country, country_code, charger_class,
    session_date, sessions_count, total_energy_kwh, total_revenue_eur,
    round(tenths / sessions_count) / 10 as avg_duration_min,
    if(num_connectors <> 0, least(round(tenths * 1000 / (1440::bigint * num_connectors)) / 10000, 1), 1)
        as utilization_rate
from days
left join dim_station using (station_id)
