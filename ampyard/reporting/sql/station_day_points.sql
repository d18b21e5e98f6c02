-- Station-days with their utilization in whole ten-thousandths, which add up exactly.
select *, round(utilization_rate * 10000)::bigint as points from station_utilization
