SELECT DISTINCT
    message_id,
    id,
    CASE
        WHEN id IS NULL OR source IS NULL OR severity IS NULL OR start_time IS NULL
            OR start_lat IS NULL OR start_lng IS NULL THEN 'missing_required'
        WHEN severity NOT BETWEEN 1 AND 4 THEN 'severity_range'
        WHEN abs(start_lat) > 90 OR abs(start_lng) > 180 THEN 'bad_coordinates'
        WHEN length(state) > 2 OR length(country) > 2 THEN 'too_long'
        WHEN coalesce(state, '') = '' THEN 'no_state'
        ELSE 'accepted'
    END AS verdict
FROM accident_feed
