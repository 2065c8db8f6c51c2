WITH records AS {checked_records}
SELECT
    1 AS attempt,
    if(count(reason) > 0, 'aborted', 'loaded') AS status,
    count(*) AS offered_records,
    count(reason) AS bad_records,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
    if(count(reason) > 0, 0, count(*)) AS table_rows
FROM records
UNION ALL
SELECT 2, 'loaded', count(*), 0, NULL, count(*) FROM records WHERE reason IS NULL
