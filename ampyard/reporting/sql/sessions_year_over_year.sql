-- Monthly sessions per city against the same month a year earlier.
with counts as (
    select city_key, date_trunc('month', session_date)::date as month, count(distinct session_id) as sessions
    from fct_charging_sessions
    where year(session_date) in (2024, 2025)
    group by all
),
grid as (
    select city_key, month, max(sessions) as sessions
    from (select * from counts union all select city_key, m.month, 0 from reporting_months m, counts)
    group by all
)
select
    now.*,
    prior.sessions as prior_year_sessions,
    (now.sessions - prior.sessions) / nullif(prior.sessions, 0) as yoy_change
from grid now
left join grid prior on prior.city_key is not distinct from now.city_key
    and prior.month + interval 1 year = now.month
