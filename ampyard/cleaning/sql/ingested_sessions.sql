-- The repaired first copy of each usable session, with the time at which it was ingested.
-- The estimate is worked out in hundredths of a kWh: tenths of a minute * kW * 0.85 * 100 / 600.
select
    session_id,
    r.station_id,
    r.city_key,
    started as start_time,
    started::date as session_date,
    hour(started)::int as session_hour,
    minutes as duration_min,
    coalesce(
        try_cast(energy_kwh::varchar as decimal(8, 2)),
        case when power_kw is not null then
            try_cast(least(round((minutes * 10)::bigint * power_kw * 17 / 120), 9500)::bigint * 0.01 as decimal(8, 2))
        end
    ) as energy_kwh,
    abs(try_cast(cost_eur::varchar as decimal(8, 2))) as cost_eur,
    r.connector_type,
    case titled when 'Rfid Card' then 'RFID Card' else titled end as payment_method,
    ingested_at
from judged_records r
left join clean_stations s on s.station_id = r.station_id
left join title_cased_labels on label = payment_method
where reason is null
