-- The cleaned history plus the sessions that first appear, in usable form, in a billing file.
with chosen as (
    select
        *,
        case
            when regexp_full_match(start_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                then try_cast(left(start_time, 26) as timestamp)
            when regexp_full_match(start_time, '\d\d/\d\d/\d{4} \d\d:\d\d')
                then try_strptime(start_time, '%d/%m/%Y %H:%M')
        end as started,
        try_cast(duration_min::varchar as decimal(8, 1)) as minutes,
        regexp_extract_all(
            regexp_replace(payment_method, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '\pL+|\PL+'
        ) as runs,
        array_to_string([upper(run[1]) || lower(run[2:]) for run in runs], '') as titled
    from land_billing_exports
    anti join clean_sessions using (session_id)
    qualify row_number() over (partition by session_id order by run_date, file_name, line_no) = 1
)
select *, 'history' as origin from clean_sessions
union all
select
    session_id,
    r.station_id,
    r.city_key,
    started,
    started::date,
    hour(started)::int,
    minutes,
    coalesce(
        try_cast(energy_kwh::varchar as decimal(8, 2)),
        case when power_kw is not null then
            try_cast(least(round((minutes * 10)::bigint * power_kw * 17 / 120), 9500)::bigint * 0.01 as decimal(8, 2))
        end
    ),
    abs(try_cast(cost_eur::varchar as decimal(8, 2))),
    r.connector_type,
    case titled when 'Rfid Card' then 'RFID Card' else titled end,
    'export'
from chosen r
left join clean_stations s on s.station_id = r.station_id
where year(started) >= 1 and minutes > 0
