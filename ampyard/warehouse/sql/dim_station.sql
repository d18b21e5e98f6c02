-- The stations with their place and charger class.
select
    station_id, station_name, city_key, city_name, country, country_code, region, operator,
    s.latitude, s.longitude, num_connectors, connector_type, power_kw,
    case
        when power_kw between 50 and 149 then 'Fast (50-149kW)'
        when power_kw > 149 then 'Ultra-Fast (150kW+)'
        else 'Standard (<50kW)'
    end as charger_class,
    data_source
from clean_stations s
left join dim_city using (city_key)
