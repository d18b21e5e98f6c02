-- The cities with typed coordinates and population.
select * replace (
    try_cast(latitude::varchar as decimal(9, 5)) as latitude,
    try_cast(longitude::varchar as decimal(9, 5)) as longitude,
    try_cast(population_millions::varchar as decimal(6, 2)) as population_millions
)
from cities_raw
