-- Registration measures for every country and month.
with months as (
    select
        country_code,
        m.month,
        coalesce(sum(registrations) filter (r.month = m.month), 0)::bigint as total_registrations,
        coalesce(sum(registrations) filter (r.month = m.month and ev_type = 'BEV'), 0) as battery
    from reporting_months m, (select * from fct_ev_registrations) r
    group by all
)
select
    country_code,
    month,
    total_registrations,
    battery / nullif(total_registrations, 0) as bev_share,
    (total_registrations - lag(total_registrations) over (partition by country_code order by month))
        / nullif(lag(total_registrations) over (partition by country_code order by month), 0) as mom_change
from months
