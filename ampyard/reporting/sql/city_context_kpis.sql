-- Mean conditions for every city and month.
select
    city_key,
    month,
    (select sum(temp_avg_c) / count(temp_avg_c) from clean_weather w
        where w.city_key = c.city_key and date_trunc('month', date) = month) as avg_temp_c,
    (select sum(congestion_index) / count(congestion_index) from fct_traffic_daily t
        where t.city_key = c.city_key and date_trunc('month', date) = month) as avg_congestion_index,
    (select sum(price_eur_per_mwh) / count(price_eur_per_mwh) from fct_energy_prices p
        where p.country_code = c.country_code and date_trunc('month', date) = month) as avg_price_eur_per_mwh
from (select *, unnest((select list(month) from reporting_months)) as month from dim_city) c
