-- One price per country and valid date.
select distinct
    country_code,
    try_cast(date as date) as date,
    try_cast(price_eur_per_mwh::varchar as decimal(8, 2)) as price_eur_per_mwh
from energy_prices_raw r
where try_cast(r.date as date)::varchar = r.date
