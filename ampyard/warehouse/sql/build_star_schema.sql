-- Every model with the rows it holds.
with counts(model, row_count) as (
    select unnest(['stg_cities', 'dim_city']), count(*) from dim_city
    union all select unnest(['stg_stations', 'dim_station']), count(*) from clean_stations
    union all select unnest(['stg_charging_sessions', 'fct_charging_sessions']), count(*) from clean_sessions
    union all select unnest(['stg_weather', 'fct_weather_daily']), count(*) from clean_weather
    union all select unnest(['stg_traffic', 'fct_traffic_daily']), count(*) from fct_traffic_daily
    union all select unnest(['stg_energy_prices', 'fct_energy_prices']), count(*) from fct_energy_prices
    union all select unnest(['stg_ev_registrations', 'fct_ev_registrations']), count(*) from fct_ev_registrations
    union all select 'dim_date', count(*) from dim_date
    union all select 'station_utilization', count(*) from station_utilization
    union all select 'regional_demand_monthly', count(*) from regional_demand_monthly
    union all select 'ev_market_growth', count(*) from ev_market_growth
    union all select 'city_daily_demand', count(*) from city_daily_demand
)
select
    model,
    case when model[:3] = 'stg' then 'staging' when model[:3] in ('dim', 'fct') then 'marts' else 'analytics' end
        as layer,
    if(model[:3] = 'stg', 'view', 'table') as materialized,
    row_count
from counts
