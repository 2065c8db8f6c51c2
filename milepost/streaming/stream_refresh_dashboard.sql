WITH merged AS {merge_feed_corrections}
SELECT * FROM (
    WITH accidents AS (SELECT * FROM merged),
    hours AS (SELECT hour(start_time) AS hour, count(*) AS n FROM accidents GROUP BY ALL)
    SELECT * FROM {seven_analyses}
)
