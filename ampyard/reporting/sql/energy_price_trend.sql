-- Monthly price level, range and peak day per country.
select
    country_code,
    date_trunc('month', date)::date as month,
    count(*) as days,
    avg(price_eur_per_mwh) as avg_price,
    min(price_eur_per_mwh) as min_price,
    max(price_eur_per_mwh) as max_price,
    first(date order by price_eur_per_mwh desc, date) as peak_date
from fct_energy_prices
where price_eur_per_mwh is not null
group by all
