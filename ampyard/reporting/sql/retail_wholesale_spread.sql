-- Retail against energy-weighted wholesale price.
select
    country_code,
    charger_class,
    date_trunc('month', session_date)::date as month,
    count(*) as sessions,
    sum(energy_kwh)::decimal(18, 2) as total_energy_kwh,
    sum(cost_eur) / sum(energy_kwh) as retail_eur_per_kwh,
    sum(wholesale_price_eur_per_kwh::decimal(8, 4) * energy_kwh) / sum(energy_kwh) as wholesale_eur_per_kwh,
    sum(cost_eur - wholesale_price_eur_per_kwh::decimal(8, 4) * energy_kwh) / sum(energy_kwh)
        as spread_eur_per_kwh
from fct_charging_sessions
where energy_kwh > 0 and cost_eur is not null and wholesale_price_eur_per_kwh is not null
group by 1, 2, 3
