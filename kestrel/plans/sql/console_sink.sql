SELECT 'key:' || coalesce(msg_key, 'null') || '   value:' || coalesce(msg_value, 'null') AS record, count(*) AS printed
FROM (SELECT DISTINCT topic, part_id, msg_offset, msg_key, msg_value FROM topic_messages)
GROUP BY record
