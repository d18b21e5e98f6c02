-- Monthly registrations per country, with running total and growth on the preceding row.
with months as (
    select
        country_code,
        month,
        sum(if(ev_type = 'BEV', registrations, 0))::bigint as bev_registrations,
        sum(if(ev_type = 'PHEV', registrations, 0))::bigint as phev_registrations,
        sum(registrations)::bigint as total_registrations
    from fct_ev_registrations
    group by all
)
select
    m.*,
    (sum(m.total_registrations) over (partition by m.country_code order by m.month))::bigint
        as cumulative_registrations,
    round(1000 * (m.total_registrations - p.total_registrations) / nullif(p.total_registrations, 0)) / 10
        as mom_growth_pct
from months m
asof left join months p on p.country_code = m.country_code and p.month < m.month
