-- The network's demand on each day of the calendar.
select
    d.*,
    count(session_id) as sessions,
    coalesce(sum(energy_kwh), 0)::decimal(18, 2) as total_energy_kwh,
    coalesce(sum(cost_eur), 0)::decimal(18, 2) as total_revenue_eur
from dim_date d
left join fct_charging_sessions on session_date = date_day
group by all
