SELECT row_number() OVER (ORDER BY start_time, id)::INTEGER AS position, *
FROM accidents
QUALIFY position <= 10
