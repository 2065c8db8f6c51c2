SELECT * EXCLUDE (state), state FROM {export_with_utc_times} WHERE state <> ''
