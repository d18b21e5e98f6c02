-- Every raw billing record with its typed start and duration, and the reason, if any, for dropping it.
with typed as (
    select
        *,
        row_number() over (
            partition by session_id
            order by ingested_at, station_id, city_key, start_time, duration_min, energy_kwh, cost_eur,
                connector_type, payment_method
        ) as copy_no,
        case
            when regexp_full_match(start_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                then try_cast(left(start_time, 26) as timestamp)
            when regexp_full_match(start_time, '\d\d/\d\d/\d{4} \d\d:\d\d')
                then try_strptime(start_time, '%d/%m/%Y %H:%M')
        end as started,
        try_cast(duration_min::varchar as decimal(8, 1)) as minutes
    from charging_sessions_raw
)
select
    *,
    case
        when copy_no > 1 then 'duplicate'
        when started is null or year(started) < 1 then 'bad_timestamp'
        when coalesce(minutes, 0) <= 0 then 'bad_duration'
    end as reason
from typed
