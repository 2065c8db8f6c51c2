-- Each CSV record's list of fields f, and the reason to refuse it, if any.
WITH split AS (
    SELECT
        line_no,
        regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') AS is_csv,
        [
            if(token LIKE '"%', replace(token[2:-2], '""', '"'), nullif(token, ''))
            FOR token IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM accident_csv
),
checked AS (
    SELECT
        line_no,
        f,
        CASE
            WHEN NOT is_csv OR len(f) <> 46 THEN 'malformed'
            WHEN NOT regexp_full_match(f[3], '[+-]?\d+') OR NOT list_bool_and(
                [
                    regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                    FOR x IN f[6:10] || f[21:25] || f[27:28] IF x IS NOT NULL
                ] || [
                    regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?')
                    AND x NOT LIKE '0000%' AND try_cast(x[:26] AS TIMESTAMP) IS NOT NULL
                    FOR x IN [f[4], f[5], f[20]] IF x IS NOT NULL
                ] || [lower(x) IN ('true', 'false') FOR x IN f[30:42]]
            ) THEN 'bad_type'
            WHEN list_count(f[1:4] || f[6:7]) < 6 THEN 'missing_required'
            WHEN try_cast(f[3] AS DOUBLE) NOT BETWEEN 1 AND 4 THEN 'severity_range'
            WHEN length(f[15]) > 2 OR length(f[17]) > 2 THEN 'too_long'
        END AS flaw
    FROM split
)
SELECT
    line_no,
    f,
    coalesce(flaw, if(line_no > min(line_no) OVER (PARTITION BY f[1], flaw), 'repeated_id', NULL))
        AS reason
FROM checked
