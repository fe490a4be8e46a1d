SELECT DISTINCT topic, partition_id, msg_offset, msg_key, payload, msg_ts FROM kafka_records
