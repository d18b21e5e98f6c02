-- Distances to the city centre and, by trying every other station of the city, to the nearest one.
with located as (select * from dim_station where latitude is not null and longitude is not null),
places as (
    select city_key, station_id as place_id, latitude, longitude from located
    union all
    select city_key, null, latitude, longitude from dim_city
),
legs as (
    select station_id, s.city_key, place_id, 2 * 6371 * asin(sqrt(
        sin(radians(p.latitude - s.latitude) / 2) ** 2
        + cos(radians(s.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - s.longitude) / 2) ** 2
    )) as km
    from located s
    join places p on p.city_key = s.city_key
)
select
    station_id,
    city_key,
    min(km) filter (place_id is null) as centre_km,
    first(place_id order by km, place_id) filter (place_id <> station_id) as nearest_station_id,
    min(km) filter (place_id <> station_id) as nearest_station_km
from legs
group by all
