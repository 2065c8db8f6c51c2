WITH clean AS {clean_raw_accidents},
raw AS (SELECT count(*) AS raw_rows FROM accidents_raw)
SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS line_number, unnest([
    'Stage 1 data quality summary',
    'Raw rows: ' || (FROM raw),
    'Clean rows: ' || count(*),
    'Removed rows: ' || ((FROM raw) - count(*)),
    'NULL Description: ' || (count(*) - count(description)),
    'NULL City: ' || (count(*) - count(city)),
    'NULL Weather_Condition: ' || (count(*) - count(weather_condition))
]) AS line
FROM clean
