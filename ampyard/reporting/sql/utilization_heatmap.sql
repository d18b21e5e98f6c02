-- One list of daily rates per station and month.
with months as (
    select distinct station_id, date_trunc('month', session_date)::date as month, city_key
    from station_utilization
    where station_id is not null
),
days as (select *, month + unnest(range(day(last_day(month))))::int as session_date from months)
select
    station_id,
    month,
    days.city_key,
    count(utilization_rate)::int as active_days,
    list(coalesce(utilization_rate, 0) order by session_date) as daily_utilization
from days
left join station_utilization using (station_id, session_date)
group by all
