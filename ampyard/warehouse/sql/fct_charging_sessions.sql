-- Sessions with their station's attributes. Quotients of whole numbers keep rounding ties exact.
select
    session_id, s.station_id, d.city_key, d.country_code, region, operator, charger_class,
    session_date, session_hour, start_time, duration_min, energy_kwh, cost_eur,
    round((cost_eur * 100)::bigint * 10000 / nullif((energy_kwh * 100)::bigint, 0)) / 10000
        as effective_price_eur_per_kwh,
    round((price_eur_per_mwh * 100)::bigint / 10) / 10000 as wholesale_price_eur_per_kwh,
    s.connector_type, payment_method
from clean_sessions s
left join dim_station d on d.station_id = s.station_id
left join fct_energy_prices p on p.country_code = d.country_code and p.date = session_date
