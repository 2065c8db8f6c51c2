SELECT
    line_no,
    id,
    CASE WHEN line_no > first_line_no THEN 'repeated_id' ELSE 'bad_coordinates' END AS reason,
    first_line_no,
    NOT first(is_on_map) OVER (PARTITION BY id ORDER BY line_no) AS id_lost
FROM {tidy_records}
QUALIFY line_no > first_line_no OR id_lost
