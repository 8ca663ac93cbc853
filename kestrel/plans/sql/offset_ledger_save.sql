-- Ledger rows of the daily batches: both ends of every partition's range.
SELECT 'resume_reader' AS job,
       CAST(floor((epoch_us(msg_time) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+08')) / 86400000000) AS BIGINT) AS batch_id,
       topic, part_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset
FROM topic_messages GROUP BY ALL
