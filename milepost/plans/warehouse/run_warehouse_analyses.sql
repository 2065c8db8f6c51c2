WITH accidents AS {build_warehouse_table},
hours AS (
    SELECT hour(start_time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow') AS hour, count(*) AS n
    FROM accidents
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM {seven_analyses}
