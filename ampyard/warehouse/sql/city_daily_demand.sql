-- Each city-day that has weather, with its demand and conditions.
select
    w.city_key, city_name, country, c.country_code, w.date, day_of_week, is_weekend,
    count(session_id) as sessions_count,
    coalesce(sum(energy_kwh), 0)::decimal(18, 2) as total_energy_kwh,
    coalesce(sum(cost_eur), 0)::decimal(18, 2) as total_revenue_eur,
    temp_avg_c, precipitation_mm, congestion_index, price_eur_per_mwh
from clean_weather w
left join fct_charging_sessions s on s.city_key = w.city_key and session_date = w.date
left join fct_traffic_daily t on t.city_key = w.city_key and t.date = w.date
left join dim_city c on c.city_key = w.city_key
left join fct_energy_prices p on p.country_code = c.country_code and p.date = w.date
left join dim_date on date_day = w.date
group by all
