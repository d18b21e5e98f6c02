-- Window, value, orphan and grain violations.
with checks(check_name, rows_checked, violations) as (
    select 'outside_window', count(*), count(*) filter (year(start_time) not in (2024, 2025)) from clean_sessions
    union all select 'repeated_session_id', count(*), count(*) - count(distinct session_id) from clean_sessions
    union all select 'negative_cost', count(*), count(*) filter (cost_eur < 0) from clean_sessions
    union all select 'bad_energy', count(*), count(*) filter (coalesce(energy_kwh, 0) <= 0) from clean_sessions
    union all select 'orphan_station', count(*), count(*) - count(charger_class) from fct_charging_sessions
    union all select 'repeated_city_day', count(*), count(*) - count(distinct (city_key, date))
        from city_daily_demand
)
select *, violations = 0 as passed from checks
