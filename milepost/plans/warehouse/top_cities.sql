SELECT city, state, count(*) AS accident_count
FROM accidents
WHERE city IS NOT NULL
GROUP BY city, state
QUALIFY row_number() OVER (ORDER BY count(*) DESC, city, state NULLS FIRST) <= 10
