-- The failures of each uniqueness, not-null and relationship test.
with identifiers(models, column_name, ids) as (
    select ['stg_cities', 'dim_city'], 'city_key', list(city_key) from dim_city
    union all select ['stg_stations', 'dim_station'], 'station_id', list(station_id) from dim_station
    union all select ['stg_charging_sessions', 'fct_charging_sessions'], 'session_id', list(session_id)
        from fct_charging_sessions
    union all select ['dim_date'], 'date_day', list(date_day::varchar) from dim_date
),
tests(model, column_name, test, failures) as (
    select unnest(models), column_name, 'not_null', coalesce(len(ids) - list_count(ids), 0) from identifiers
    union all select unnest(models), column_name, 'unique', (
        select count(*) from (select id from unnest(ids) as each_id(id) group by id having count(id) > 1)
    ) from identifiers
    union all select 'stg_charging_sessions', 'duration_min', 'not_null', count(*) - count(duration_min)
        from clean_sessions
    union all select unnest(['stg_ev_registrations', 'fct_ev_registrations']), 'country_code', 'not_null',
        count(*) - count(country_code) from fct_ev_registrations
    union all select 'stg_energy_prices', 'country_code', 'not_null', count(*) - count(country_code)
        from fct_energy_prices
    union all select 'stg_traffic', 'city_key', 'not_null', count(*) - count(city_key) from fct_traffic_daily
    union all select 'stg_weather', 'city_key', 'not_null', count(*) - count(city_key) from clean_weather
    union all select 'city_daily_demand', 'city_key', 'not_null', count(*) - count(city_key)
        from city_daily_demand
    union all select 'city_daily_demand', 'date', 'not_null', count(*) - count(date) from city_daily_demand
    union all select 'station_utilization', 'station_id', 'not_null', count(*) - count(station_id)
        from station_utilization
    union all select 'dim_station', 'city_key', 'relationships', count(city_key)
        from dim_station anti join dim_city using (city_key)
    union all select 'fct_charging_sessions', 'station_id', 'relationships', count(station_id)
        from fct_charging_sessions anti join dim_station using (station_id)
)
select *, failures = 0 as passed from tests
