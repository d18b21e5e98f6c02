-- The three baselines for each city's next 30 days.
select city_key, model, date, forecast_sessions from baseline_projections where days_left = 0
