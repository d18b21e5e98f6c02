-- How many rows went into and came out of each source, and how many each fix touched.
with timed as (select * from judged_records where coalesce(reason, 'bad_duration') = 'bad_duration')
select 'stations' as section, 'rows_in' as metric, count(*) as value from stations_raw
union all select 'stations', 'rows_out', count(*) from clean_stations
union all select 'stations', 'duplicates_removed', count(*) - count(distinct station_id) from stations_raw
union all select 'stations', 'cities', count(distinct city_key) from clean_stations
union all select 'charging_sessions', 'rows_in', count(*) from charging_sessions_raw
union all select 'charging_sessions', 'rows_out', count(*) from clean_sessions
union all select 'charging_sessions', 'duplicates_removed', count(*) from judged_records where copy_no > 1
union all select 'charging_sessions', 'bad_timestamps', count(*) from judged_records where reason = 'bad_timestamp'
union all select 'charging_sessions', 'sign_errors', count(*) from timed
    where try_cast(cost_eur::varchar as decimal(8, 2)) < 0
union all select 'charging_sessions', 'missing_energy', count(*) from timed
    where try_cast(energy_kwh::varchar as decimal(8, 2)) is null
union all select 'charging_sessions', 'bad_durations', count(*) from timed where minutes <= 0
union all select 'charging_sessions', 'null_durations', count(*) from timed where minutes is null
union all select 'weather', 'rows_in', count(*) from weather_raw
union all select 'weather', 'rows_out', count(*) from weather_readings
union all select 'weather', 'missing_temperatures', count(*) from weather_readings where temp_avg_c is null
union all select 'cities', 'rows_in', count(*) from cities_raw
union all select 'cities', 'rows_out', count(*) from dim_city
union all select 'traffic', 'rows_in', count(*) from traffic_raw
union all select 'traffic', 'rows_out', count(*) from fct_traffic_daily
union all select 'energy_prices', 'rows_in', count(*) from energy_prices_raw
union all select 'energy_prices', 'rows_out', count(*) from fct_energy_prices
union all select 'ev_registrations', 'rows_in', count(*) from ev_registrations_raw
union all select 'ev_registrations', 'rows_out', count(*) from fct_ev_registrations
