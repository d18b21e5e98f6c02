-- Station-days beyond 2.5 standard deviations. The threshold is tested in whole numbers.
select
    station_id, city_name, session_date, utilization_rate,
    (points - avg(points) over station) / stddev_pop(points) over station as z_utilization
from station_day_points
window station as (partition by station_id)
qualify 4 * (count(*) over station * points - sum(points) over station) ** 2
    > 25 * (count(*) over station * sum(points * points) over station - sum(points) over station ** 2)
