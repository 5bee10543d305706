SELECT * FROM {silver_rebuild} WHERE window_end <= {final_watermark}
