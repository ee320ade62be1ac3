SELECT DISTINCT topic, partition, "offset", key, value, ts FROM log_records
