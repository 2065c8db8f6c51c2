SELECT line_no, reason FROM {checked_records} WHERE reason IS NOT NULL
