SELECT
    state,
    count(*) AS export_rows,
    count(*) FILTER (state <> '') AS warehouse_rows,
    if(state <> '', 'equal', 'no_state') AS status
FROM accident_export
GROUP BY state
