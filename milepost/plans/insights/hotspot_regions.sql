WITH RECURSIVE dense AS (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS cell
    FROM {map_cells}
    WHERE accident_count >= 3
),
touching AS (
    SELECT a.cell, b.cell AS other
    FROM dense AS a
    JOIN dense AS b
        ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reached (cell, origin) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell)
),
regions AS (SELECT cell, min(origin) AS region FROM reached GROUP BY cell)
SELECT
    cell_y,
    cell_x,
    accident_count,
    arg_min(cell_y, cell) OVER whole AS region_y,
    arg_min(cell_x, cell) OVER whole AS region_x,
    count(*) OVER whole AS region_cells,
    (sum(accident_count) OVER whole)::BIGINT AS region_accidents
FROM dense JOIN regions USING (cell)
WINDOW whole AS (PARTITION BY region)
