-- One row per raw record and column, with the stripped value and whether it is a marker.
SELECT
    line_no,
    column_name,
    value,
    regexp_replace(value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        AS stripped,
    value IN (
        '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) AS is_marker,
    column_name IN [
        'amenity', 'bump', 'crossing', 'give_way', 'junction', 'no_exit', 'railway', 'roundabout',
        'station', 'stop', 'traffic_calming', 'traffic_signal', 'turning_loop'
    ] AS is_flag
FROM accidents_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
