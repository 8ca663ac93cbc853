-- Distance between each saved position and the end of every partition of its topic.
WITH s AS (SELECT zk_path, saved_at, offsets_text,
                  list_filter(list_transform(string_split(coalesce(offsets_text, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS entries
           FROM offset_saves),
v AS (SELECT * FROM s
      WHERE offsets_text IS NOT NULL AND len(entries) > 0
        AND len(list_filter(entries, lambda x: NOT regexp_full_match(x, '[0-9]+:[0-9]+'))) = 0
        AND len(list_distinct(list_transform(entries, lambda x: split_part(x, ':', 1)::INTEGER))) = len(entries)),
e AS (SELECT zk_path, saved_at, unnest(entries) AS entry FROM v),
p AS (SELECT zk_path, CAST(split_part(entry, ':', 1) AS INTEGER) AS part_id,
             CAST(split_part(entry, ':', 2) AS BIGINT) AS off, saved_at FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY zk_path, part_id ORDER BY saved_at DESC, off DESC) AS rn FROM p),
ends AS (SELECT topic, part_id, max(msg_offset) + 1 AS log_end FROM topic_messages GROUP BY ALL),
paths AS (SELECT DISTINCT zk_path, split_part(zk_path, '/', -1) AS topic FROM offset_saves)
SELECT paths.zk_path, paths.topic, ends.part_id, ends.log_end, r.off AS resume_offset, ends.log_end - r.off AS lag
FROM paths JOIN ends ON ends.topic = paths.topic
LEFT JOIN r ON r.zk_path = paths.zk_path AND r.part_id = ends.part_id AND r.rn = 1
