-- One repaired row per usable session.
select * exclude (ingested_at) from ingested_sessions
