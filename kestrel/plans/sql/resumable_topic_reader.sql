-- The resumed messages of topic_resume, each with its labelled line.
WITH s AS (SELECT zk_path, saved_at, offsets_text,
                  list_filter(list_transform(string_split(coalesce(offsets_text, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS entries
           FROM offset_saves WHERE zk_path = '/consumers/resume_reader/offsets/app_events'),
v AS (SELECT * FROM s
      WHERE offsets_text IS NOT NULL AND len(entries) > 0
        AND len(list_filter(entries, lambda x: NOT regexp_full_match(x, '[0-9]+:[0-9]+'))) = 0
        AND len(list_distinct(list_transform(entries, lambda x: split_part(x, ':', 1)::INTEGER))) = len(entries)),
e AS (SELECT saved_at, unnest(entries) AS entry FROM v),
p AS (SELECT CAST(split_part(entry, ':', 1) AS INTEGER) AS part_id, CAST(split_part(entry, ':', 2) AS BIGINT) AS off, saved_at FROM e),
r AS (SELECT part_id, off FROM (SELECT *, row_number() OVER (PARTITION BY part_id ORDER BY saved_at DESC, off DESC) AS rn FROM p) WHERE rn = 1)
SELECT DISTINCT m.topic, m.part_id, m.msg_offset, m.msg_key, m.msg_value,
       'key:' || coalesce(m.msg_key, 'null') || '   value:' || coalesce(m.msg_value, 'null') AS line
FROM topic_messages m JOIN r ON r.part_id = m.part_id
WHERE m.topic = 'app_events' AND m.msg_offset >= r.off
