SELECT
    row_number() OVER (ORDER BY high_count DESC, accident_count DESC, cell_y, cell_x)::INTEGER
        AS zone_rank,
    *
FROM {map_cells}
WHERE high_count > 0
QUALIFY zone_rank <= 100
