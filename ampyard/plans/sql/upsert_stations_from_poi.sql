-- The stations after each one's newest registry document has replaced or added it.
with newest as (
    select
        *,
        regexp_extract_all(
            regexp_replace(connector_type, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '\pL+|\PL+'
        ) as runs,
        array_to_string([upper(run[1]) || lower(run[2:]) for run in runs], '') as titled
    from extract_stations_from_poi
    qualify row_number() over (partition by station_id order by fetched_at desc, record_id desc) = 1
)
select *, 'kept' as action from clean_stations anti join newest using (station_id)
union all
select
    station_id,
    station_name,
    city_key,
    regexp_replace(operator, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'),
    try_cast(latitude::varchar as decimal(9, 5)),
    try_cast(longitude::varchar as decimal(9, 5)),
    num_connectors,
    case titled when 'Ccs' then 'CCS' when 'Chademo' then 'CHAdeMO' else titled end,
    try_cast(round(power_kw) as int),
    source,
    if(station_id in (select station_id from clean_stations), 'updated', 'inserted')
from newest
