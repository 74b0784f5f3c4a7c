-- uses: usable_member_pages
SELECT member ->> 'symbol' AS symbol, member ->> 'name' AS name,
       member ->> 'sector' AS sector, member ->> 'subSector' AS subsector,
       coalesce(array_to_string(list_sort(
           [k FOR k IN json_keys(member) IF k NOT IN ('symbol', 'name', 'sector', 'subSector')]
       ), ','), '') AS extra_keys,
       ingestion_date
FROM (SELECT ingestion_date, unnest(members) AS member FROM usable_member_pages)
