SELECT topic, msg_key, part_id, msg_offset, msg_value, msg_time
FROM topic_messages WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY msg_time DESC, part_id DESC, msg_offset DESC) = 1
