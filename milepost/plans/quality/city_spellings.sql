WITH spellings AS (
    SELECT state, city, count(*) AS accident_count
    FROM accidents
    WHERE city IS NOT NULL
    GROUP BY state, city
)
SELECT *, first(city) OVER same_name AS usual_city
FROM spellings
WINDOW same_name AS (
    PARTITION BY state, lower(nfc_normalize(regexp_replace(city, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
    ORDER BY accident_count DESC, city
)
QUALIFY city <> usual_city
