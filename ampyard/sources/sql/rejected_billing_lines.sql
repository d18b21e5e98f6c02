-- The lines of the complete billing files that give no record, each with the first thing wrong with it.
with lines as (
    select
        *,
        try_cast(regexp_extract(file_name, '(?:^|/)(\d{4}-\d\d-\d\d)_sessions\.csv$', 1) as date) as run_date,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) as cells
    from billing_export_lines
    anti join land_billing_exports using (file_name, line_no)
    where line_no <> 1
)
select
    file_name,
    line_no,
    run_date,
    line,
    case
        when array_to_string(cells, ',') <> line then 'bad_quoting'
        when len(cells) <> 9 then 'wrong_field_count'
        when cells[1] in ('', '""') then 'no_session_id'
        else 'bad_number'
    end as problem
from lines
where run_date is not null
