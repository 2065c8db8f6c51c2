SELECT
    COLUMNS(lambda name: name NOT IN ('first_line_no', 'is_on_map') AND name NOT IN [
        'amenity', 'bump', 'crossing', 'give_way', 'junction', 'no_exit', 'railway', 'roundabout',
        'station', 'stop', 'traffic_calming', 'traffic_signal', 'turning_loop'
    ]),
    map_extract_value(MAP {'True': true, 'False': false}, COLUMNS([
        'amenity', 'bump', 'crossing', 'give_way', 'junction', 'no_exit', 'railway', 'roundabout',
        'station', 'stop', 'traffic_calming', 'traffic_signal', 'turning_loop'
    ])) AS '\0'
FROM {tidy_records}
WHERE line_no = first_line_no AND is_on_map
