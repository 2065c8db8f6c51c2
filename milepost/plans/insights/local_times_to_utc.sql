-- The offset of the day before stands, unless it doesn't fit and that of the day after does.
WITH zoned AS (
    SELECT id, start_time, name AS zone
    FROM accidents
    LEFT JOIN pg_timezone_names()
        ON name = timezone AND (name = 'UTC' OR name LIKE '%/%') AND name NOT LIKE 'SystemV/%'
),
guessed AS (
    SELECT
        *,
        timezone('UTC', timezone(zone, start_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old,
        timezone('UTC', timezone(zone, start_time + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_new,
        timezone(zone, timezone('UTC', by_old)) = start_time AS old_fits,
        timezone(zone, timezone('UTC', by_new)) = start_time AS new_fits
    FROM zoned
)
SELECT
    id,
    start_time,
    if(new_fits AND NOT old_fits, by_new, by_old) AS start_utc,
    date_sub('second', start_utc, start_time)::INTEGER AS offset_seconds
FROM guessed
