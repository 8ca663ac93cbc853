-- Every distinct message with its UTC date.
SELECT DISTINCT topic, part_id, msg_offset, msg_key, msg_value, msg_time,
       CAST(timezone('UTC', msg_time) AS DATE) AS msg_date
FROM topic_messages
