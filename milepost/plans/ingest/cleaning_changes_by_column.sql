WITH classified AS (
    SELECT
        column_name,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN is_marker THEN 'marker'
            WHEN stripped = '' THEN 'blank'
            WHEN is_flag AND stripped NOT IN ('True', 'False') THEN 'bad_flag'
            WHEN stripped <> value THEN 'padded'
            ELSE 'intact'
        END AS class
    FROM {raw_values}
)
SELECT
    column_name,
    count(*) FILTER (class = 'null') AS null_count,
    count(*) FILTER (class = 'marker') AS marker_count,
    count(*) FILTER (class = 'blank') AS blank_count,
    count(*) FILTER (class = 'bad_flag') AS bad_flag_count,
    count(*) FILTER (class = 'padded') AS padded_count,
    count(*) FILTER (class = 'intact') AS intact_count
FROM classified
GROUP BY column_name
