SELECT street, count(*) AS estimated_count
FROM accidents
WHERE street IS NOT NULL
GROUP BY street
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
