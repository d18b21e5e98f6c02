-- Every registration row with a valid month.
select country_code, date_trunc('month', try_cast(day as date))::date as month, ev_type, registrations
from (select *, if(length(month) = 7, month || '-01', month) as day from ev_registrations_raw)
where try_cast(day as date)::varchar = day
