-- The first day of each month of the calendar.
select date_day as month from dim_date where day(date_day) = 1
