-- Ten most frequent non-NULL values per topic; ties broken by value.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM topic_messages WHERE msg_value IS NOT NULL),
c AS (SELECT topic, msg_value, count(*) AS messages FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, msg_value ASC) AS rk FROM c)
SELECT topic, CAST(rk AS INTEGER) AS rank, msg_value, messages FROM r WHERE rk <= 10
