-- The cleaned daily weather per city.
select * from clean_weather
