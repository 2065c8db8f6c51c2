SELECT
    count(*) AS record_count,
    (SELECT count(*) FROM (DESCRIBE accidents))::INTEGER AS column_count,
    count(DISTINCT state) AS state_count
FROM accidents
