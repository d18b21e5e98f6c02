-- Every label of the raw tables, trimmed, with each run of letters capitalized.
with labels as (
    select connector_type as label from stations_raw
    union
    select payment_method from charging_sessions_raw
),
runs as (
    select label, regexp_extract_all(
        regexp_replace(label, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '\pL+|\PL+'
    ) as runs
    from labels
)
select label, array_to_string([upper(run[1]) || lower(run[2:]) for run in runs], '') as titled
from runs
