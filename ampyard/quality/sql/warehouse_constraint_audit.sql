-- Rows that break each table's primary key, foreign keys and not-null rules.
with flags(table_name, primary_key, foreign_key, not_null) as (
    select 'dim_city', count(*) over (partition by city_key) > 1, false, latitude is null or longitude is null
    from dim_city
    union all
    select
        'dim_station',
        count(*) over (partition by station_id) > 1,
        city_key not in (select city_key from dim_city),
        station_name || operator || connector_type is null
            or latitude + longitude is null or num_connectors is null or power_kw is null
    from dim_station
    union all
    select
        'fct_charging_sessions',
        count(*) over (partition by session_id) > 1,
        (city_key is not null and city_key not in (select city_key from dim_city))
            or (station_id is not null and station_id not in (select station_id from dim_station))
            or year(session_date) not in (2024, 2025),
        country_code || connector_type || payment_method is null or energy_kwh + cost_eur is null
    from fct_charging_sessions
    union all
    select
        'fct_energy_prices',
        count(*) over (partition by country_code, date) > 1,
        year(date) not in (2024, 2025),
        price_eur_per_mwh is null
    from fct_energy_prices
    union all
    select
        'fct_weather_daily',
        count(*) over (partition by city_key, date) > 1,
        city_key not in (select city_key from dim_city) or year(date) not in (2024, 2025),
        data_source is null
    from clean_weather
    union all
    select
        'fct_traffic_daily',
        count(*) over (partition by city_key, date) > 1,
        city_key not in (select city_key from dim_city) or year(date) not in (2024, 2025),
        congestion_index is null
    from fct_traffic_daily
    union all
    select
        'fct_ev_registrations',
        count(*) over (partition by country_code, month, ev_type) > 1 or ev_type is null,
        false,
        ev_type is null or registrations is null
    from fct_ev_registrations
    union all
    select unnest([
        'dim_city', 'dim_station', 'fct_charging_sessions', 'fct_energy_prices', 'fct_weather_daily',
        'fct_traffic_daily', 'fct_ev_registrations'
    ]), false, false, false
)
select table_name, kind, count(*) filter (violated) as violations
from flags unpivot (violated for kind in (primary_key, foreign_key, not_null))
group by all
