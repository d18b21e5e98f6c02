-- Registrations per region, each country counting once.
select region, month, count(distinct country_code) as countries, sum(registrations)::bigint as total_registrations
from fct_ev_registrations
left join (select distinct country_code, region from dim_city) using (country_code)
group by all
