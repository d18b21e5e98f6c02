-- Every raw record that cleaning drops.
select session_id, station_id, start_time, duration_min, cost_eur, ingested_at, reason
from judged_records
where reason is not null
