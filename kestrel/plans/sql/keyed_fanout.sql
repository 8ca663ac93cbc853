-- Six fixed (key, value) pairs for every line of every file.
WITH f AS (SELECT file_name, replace(replace(content, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS t FROM text_files),
g AS (SELECT file_name, CASE WHEN t = '' THEN NULL
                             WHEN right(t, 1) = chr(10) THEN left(t, length(t) - 1) ELSE t END AS body FROM f),
l AS (SELECT file_name, CAST(generate_subscripts(string_split(body, chr(10)), 1) AS INTEGER) AS line_no
      FROM g WHERE body IS NOT NULL),
p AS (SELECT * FROM (VALUES (1, 'key1', 'test11'), (2, 'key2', 'test22'), (3, 'key3', 'test33'),
                            (4, 'key4', 'test44'), (5, 'key5', 'test55'), (6, 'key6', 'test66')) t(pair_index, msg_key, msg_value))
SELECT l.file_name, l.line_no, CAST(p.pair_index AS INTEGER) AS pair_index, p.msg_key, p.msg_value FROM l CROSS JOIN p
