-- The network's totals and its most and least utilized named cities.
select *
from (
    select
        count(*) as sessions,
        count(distinct station_id) as stations,
        count(distinct city_key) as cities,
        sum(energy_kwh)::decimal(18, 2) as total_energy_kwh,
        sum(cost_eur)::decimal(18, 2) as total_revenue_eur,
        min(start_time) as first_start,
        max(start_time) as last_start
    from fct_charging_sessions
)
positional join (
    select
        arg_min(city_name, position) as highest_city,
        arg_min(avg_utilization, position) as highest_utilization,
        arg_max(city_name, position) as lowest_city,
        arg_max(avg_utilization, position) as lowest_utilization
    from utilization_by_city
    where city_name is not null
)
