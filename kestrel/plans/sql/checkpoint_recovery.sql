-- Lifetime number of distinct messages per exact value.
SELECT msg_value, count(*) AS total
FROM (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM topic_messages) m GROUP BY ALL
