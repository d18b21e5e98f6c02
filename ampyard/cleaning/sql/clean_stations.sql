-- The first delivered row of each station, with tidy labels and typed coordinates.
with chosen as (
    select *
    from stations_raw
    qualify row_number() over (
        partition by station_id
        order by ingested_at, station_name, city_key, operator, latitude, longitude, num_connectors,
            connector_type, power_kw, source
    ) = 1
)
select
    station_id,
    station_name,
    city_key,
    regexp_replace(operator, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') as operator,
    try_cast(latitude::varchar as decimal(9, 5)) as latitude,
    try_cast(longitude::varchar as decimal(9, 5)) as longitude,
    num_connectors,
    case titled when 'Ccs' then 'CCS' when 'Chademo' then 'CHAdeMO' else titled end as connector_type,
    power_kw,
    source as data_source
from chosen
left join title_cased_labels on label = connector_type
