-- The days of 2024 and 2025.
select
    date_day,
    year(date_day)::int as year,
    quarter(date_day)::int as quarter,
    month(date_day)::int as month,
    monthname(date_day) as month_name,
    weekofyear(date_day)::int as iso_week,
    isodow(date_day)::int as day_of_week,
    isodow(date_day) >= 6 as is_weekend
from (select date '2024-01-01' + range::int as date_day from range(731))
