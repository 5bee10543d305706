SELECT max(date_ingestion) FROM {stored_rows}
