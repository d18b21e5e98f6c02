-- The well-formed records of the complete billing files.
with lines as (
    select
        *,
        try_cast(regexp_extract(file_name, '(?:^|/)(\d{4}-\d\d-\d\d)_sessions\.csv$', 1) as date) as run_date,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) as cells
    from billing_export_lines
    where line_no <> 1
),
records as (
    select
        *,
        [nullif(if(cell like '"%', replace(cell[2:-2], '""', '"'), cell), '') for cell in cells] as field
    from lines
    where run_date is not null and len(cells) = 9 and array_to_string(cells, ',') = line
)
select
    file_name,
    line_no,
    run_date,
    field[1] as session_id,
    field[2] as station_id,
    field[3] as city_key,
    field[4] as start_time,
    field[5]::double as duration_min,
    field[6]::double as energy_kwh,
    field[7]::double as cost_eur,
    field[8] as connector_type,
    field[9] as payment_method
from records
where field[1] is not null
    and list_bool_and([x is null or regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)') for x in field[5:7]])
