-- What each ingestion day brought.
select
    ingested_at::date as run_date,
    count(*) as rows_read,
    count(*) filter (reason = 'duplicate') as duplicates,
    count(*) filter (reason <> 'duplicate') as rejected,
    count(*) filter (reason is null) as rows_loaded,
    count(*) filter (reason is null and started::date < ingested_at::date) as late_rows,
    count(distinct started::date) filter (reason is null) as session_dates
from judged_records
group by all
