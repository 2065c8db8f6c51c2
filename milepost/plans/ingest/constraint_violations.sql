WITH layers AS (
    SELECT 'accidents' AS table_name, * REPLACE (epoch_ms(start_time) AS start_time)
    FROM (SELECT * EXCLUDE (end_time, weather_timestamp) FROM accidents)
    UNION ALL BY NAME
    SELECT 'accident_feed' AS table_name, * REPLACE (epoch_ms(start_time) AS start_time)
    FROM (SELECT * EXCLUDE (end_time, weather_timestamp) FROM accident_feed)
    UNION ALL BY NAME
    SELECT 'accident_export' AS table_name, * FROM accident_export
),
counts AS (
    SELECT
        table_name,
        count(id) - count(DISTINCT id) AS id_unique,
        count(*) - count(id) AS id_not_null,
        count(*) - count(source) AS source_not_null,
        count(*) - count(severity) AS severity_not_null,
        count(*) - count(start_time) AS start_time_not_null,
        count(*) - count(start_lat) AS start_lat_not_null,
        count(*) - count(start_lng) AS start_lng_not_null,
        count(*) FILTER (severity NOT BETWEEN 1 AND 4) AS severity_range,
        count(*) FILTER (length(state) > 2) AS state_length,
        count(*) FILTER (length(country) > 2) AS country_length
    FROM layers
    GROUP BY table_name
)
SELECT * FROM counts UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
