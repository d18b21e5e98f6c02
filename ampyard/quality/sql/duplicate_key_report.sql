-- Repeated and conflicting keys of each raw source.
with keys(table_name, copies, variants) as (
    select 'charging_sessions_raw', count(*), count(distinct (
        station_id, city_key, start_time, duration_min, energy_kwh, cost_eur, connector_type, payment_method
    )) from charging_sessions_raw group by session_id
    union all select 'stations_raw', count(*), count(distinct (
        station_name, city_key, operator, latitude, longitude, num_connectors, connector_type, power_kw, source
    )) from stations_raw group by station_id
    union all select 'cities_raw', count(*), count(distinct r) from cities_raw r group by city_key
    union all select 'weather_raw', count(*), count(distinct r) from weather_raw r group by city_key, date
    union all select 'traffic_raw', count(*), count(distinct r) from traffic_raw r group by city_key, date
    union all select 'energy_prices_raw', count(*), count(distinct r) from energy_prices_raw r
        group by country_code, date
    union all select 'ev_registrations_raw', count(*), count(distinct r) from ev_registrations_raw r
        group by country_code, month, ev_type
    union all select unnest([
        'charging_sessions_raw', 'stations_raw', 'cities_raw', 'weather_raw', 'traffic_raw',
        'energy_prices_raw', 'ev_registrations_raw'
    ]), 0, 0
)
select
    table_name,
    sum(copies)::bigint as row_count,
    count(*) filter (copies > 0) as distinct_keys,
    count(*) filter (copies > 1) as repeated_keys,
    count(*) filter (variants > 1) as conflicting_keys,
    max(copies) as max_copies
from keys
group by all
