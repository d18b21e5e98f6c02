-- Cities ranked by mean utilization.
select *, row_number() over (order by avg_utilization desc, city_key) as position
from (
    select city_key, city_name, count(*) as station_days, sum(points) / (10000 * count(*)) as avg_utilization
    from station_day_points
    where city_key is not null
    group by all
)
