-- Sessions per station id that the station dimension lacks.
select
    station_id,
    count(*) as sessions,
    sum(cost_eur)::decimal(18, 2) as total_revenue_eur,
    min(start_time) as first_start,
    max(start_time) as last_start
from fct_charging_sessions
anti join dim_station using (station_id)
group by all
