SELECT * FROM {silver_stream}
