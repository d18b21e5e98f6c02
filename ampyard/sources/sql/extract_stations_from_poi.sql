-- One flat station per registry document that is a JSON object with an integer ID.
with documents as (
    select *, json_transform(body, '{
        "ID": "BIGINT",
        "AddressInfo": {"Title": "VARCHAR", "Latitude": "DOUBLE", "Longitude": "DOUBLE"},
        "OperatorInfo": {"Title": "VARCHAR"},
        "Connections": [{"PowerKW": "DOUBLE", "ConnectionType": {"Title": "VARCHAR"}}]
    }') as doc
    from (select * replace (case when json_valid(body) then body end as body) from poi_documents)
    where json_type(body, '$.ID') in ('BIGINT', 'UBIGINT')
)
select
    record_id,
    'OCM-' || doc.ID as station_id,
    coalesce(doc.AddressInfo.Title, city_key || '-station') as station_name,
    city_key,
    coalesce(doc.OperatorInfo.Title, 'Unknown Operator') as operator,
    coalesce(doc.AddressInfo.Latitude, c.latitude) as latitude,
    coalesce(doc.AddressInfo.Longitude, c.longitude) as longitude,
    greatest(len(doc.Connections), 1)::int as num_connectors,
    coalesce(doc.Connections[1].ConnectionType.Title, 'Type 2') as connector_type,
    coalesce(nullif(list_max([coalesce(plug.PowerKW, 0) for plug in doc.Connections]), 0), 22) as power_kw,
    'registry_api' as source,
    fetched_at
from documents
left join cities_raw c using (city_key)
