SELECT * FROM {clean_raw_accidents}
