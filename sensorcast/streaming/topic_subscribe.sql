SELECT key, value, topic, partition, "offset" AS offset, timestamp, timestampType FROM speed_msgs
