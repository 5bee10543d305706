SELECT max(timestamp_event) - INTERVAL 10 MINUTE FROM {stored_rows}
