-- Each city's cold days and the sessions on them.
with cold as (select city_key, date as session_date from clean_weather where temp_avg_c < 5),
counts as (
    select
        city_key,
        (select count(*) from cold where cold.city_key = c.city_key) as cold_days,
        (select count(*) from fct_charging_sessions s where s.city_key = c.city_key) as total_sessions,
        (select count(*) from fct_charging_sessions s semi join cold using (city_key, session_date)
            where s.city_key = c.city_key) as cold_day_sessions
    from dim_city c
)
select *, cold_day_sessions / nullif(total_sessions, 0) as cold_share from counts
