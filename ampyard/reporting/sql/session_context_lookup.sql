-- Each session with its day's temperature and congestion.
select
    session_id,
    s.city_key,
    session_date,
    coalesce(w.temp_avg_c, 10.0) as temp_avg_c,
    coalesce(t.congestion_index, 50.0) as congestion_index,
    w.temp_avg_c is null as temp_defaulted,
    t.congestion_index is null as congestion_defaulted
from fct_charging_sessions s
left join clean_weather w on w.city_key = s.city_key and w.date = session_date
left join fct_traffic_daily t on t.city_key = s.city_key and t.date = session_date
