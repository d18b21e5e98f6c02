-- Every city with its location and session measures.
select
    city_key, city_name, country, latitude, longitude, population_millions,
    coalesce(k.total_sessions, 0) as total_sessions,
    coalesce(k.active_stations, 0) as active_stations,
    k.* exclude (dimension, member, total_sessions, active_stations),
    coalesce(k.total_sessions, 0) / nullif(population_millions, 0)::double as sessions_per_million
from dim_city
left join session_kpis k on dimension = 'city_key' and member = city_key
