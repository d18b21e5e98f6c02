-- Rows and null cells of each loaded source.
with cells(table_name, cells) as (
    select 'cities', [unpack(columns(*)::varchar)] from dim_city
    union all select 'stations', [unpack(columns(*)::varchar)] from clean_stations
    union all select 'charging_sessions', [unpack(columns(*)::varchar)] from clean_sessions
    union all select 'weather', [unpack(columns(*)::varchar)] from clean_weather
    union all select 'traffic', [unpack(columns(*)::varchar)] from fct_traffic_daily
    union all select 'energy_prices', [unpack(columns(*)::varchar)] from fct_energy_prices
    union all select 'ev_registrations', [unpack(columns(*)::varchar)] from fct_ev_registrations
    union all select unnest(
        ['cities', 'stations', 'charging_sessions', 'weather', 'traffic', 'energy_prices', 'ev_registrations']
    ), null
)
select table_name, count(cells) as row_count, coalesce(sum(len(cells) - list_count(cells)), 0)::bigint as null_cells
from cells
group by all
