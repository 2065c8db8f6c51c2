WITH described AS (
    SELECT
        column_name,
        row_number() OVER ()::INTEGER AS position,
        replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type
    FROM (DESCRIBE accidents)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accidents)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    described.*,
    count(*) - count(value) AS null_count,
    count(*) FILTER (data_type = 'double' AND value LIKE '%nan') AS nan_count,
    count(*) FILTER (value = '') AS empty_count,
    count(value) - nan_count - empty_count AS filled_count
FROM described JOIN cells USING (column_name)
GROUP BY column_name, position, data_type
