-- One labelled line per distinct message.
SELECT DISTINCT topic, part_id, msg_offset,
       'key:' || coalesce(msg_key, 'null') || '   value:' || coalesce(msg_value, 'null') AS line
FROM topic_messages
