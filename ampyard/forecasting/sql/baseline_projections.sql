-- What each baseline predicts for the 30 days after a city's last day and after each backtest origin.
with origins as (
    select city_key, date as origin, max(day_no) over (partition by city_key) - day_no as days_left
    from city_daily_series
    qualify (days_left = 0 and day_no >= 28) or (days_left >= 30 and day_no >= 365 and day_no % 30 = 5)
),
targets as (select *, origin + unnest(generate_series(1, 30))::int as date from origins),
wide as (
    select
        t.*,
        avg(sessions_count) filter (isodow(s.date) = isodow(t.date) and s.date > origin - 7) as seasonal_naive,
        avg(sessions_count) filter (isodow(s.date) = isodow(t.date)) as weekday_mean_4w,
        avg(sessions_count) as flat_28d_mean
    from targets t
    join city_daily_series s on s.city_key = t.city_key and s.date between origin - 27 and origin
    group by all
)
select * from wide unpivot (forecast_sessions for model in (seasonal_naive, weekday_mean_4w, flat_28d_mean))
