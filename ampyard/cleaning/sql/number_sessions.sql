-- Gapless serial numbers in order of start time.
select *, printf('SESS-%07d', serial) as serial_id
from (select session_id, start_time, row_number() over (order by start_time, session_id) as serial from clean_sessions)
