-- One congestion reading per city and valid date.
select distinct
    city_key,
    try_cast(date as date) as date,
    try_cast(congestion_index::varchar as decimal(6, 1)) as congestion_index
from traffic_raw r
where try_cast(r.date as date)::varchar = r.date
