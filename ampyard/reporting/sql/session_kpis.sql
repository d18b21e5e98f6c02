-- The session measures overall and per member of each reporting dimension.
select
    case 0
        when grouping(region) then 'region'
        when grouping(city_key) then 'city_key'
        when grouping(operator) then 'operator'
        when grouping(charger_class) then 'charger_class'
        when grouping(payment_method) then 'payment_method'
        else 'all'
    end as dimension,
    coalesce(region, city_key, operator, charger_class, payment_method) as member,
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
group by grouping sets (region, city_key, operator, charger_class, payment_method, ())
