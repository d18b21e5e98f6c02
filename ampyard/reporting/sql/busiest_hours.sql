-- Sessions per city and starting hour.
with hours as (
    select city_key, clock.hour::int as session_hour, count(*) filter (s.session_hour = clock.hour) as sessions
    from fct_charging_sessions s, range(24) clock(hour)
    group by all
)
select
    *,
    sessions / sum(sessions) over (partition by city_key) as share,
    row_number() over (partition by city_key order by sessions desc, session_hour) = 1 as is_busiest
from hours
