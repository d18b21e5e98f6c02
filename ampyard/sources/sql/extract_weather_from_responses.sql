-- One reading per dated position of each answer whose three lists line up.
with positions as (
    select *, unnest(generate_series(1, len(daily.time)))::int as position
    from weather_responses
    where len(daily.time) = len(daily.temperature_2m_mean) and len(daily.time) = len(daily.precipitation_sum)
)
select
    response_id,
    position,
    city_key,
    try_cast(daily.time[position] as date) as date,
    nullif(daily.temperature_2m_mean[position], 'nan'::double) as temp_avg_c,
    nullif(daily.precipitation_sum[position], 'nan'::double) as precipitation_mm,
    'archive_api' as source,
    fetched_at
from positions
where try_cast(daily.time[position] as date)::varchar = daily.time[position]
