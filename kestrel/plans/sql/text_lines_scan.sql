-- Lines of every file: CRLF and CR become LF, one final LF is dropped, then split on LF.
WITH f AS (SELECT file_name, replace(replace(content, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS t FROM text_files),
g AS (SELECT file_name, CASE WHEN t = '' THEN NULL
                             WHEN right(t, 1) = chr(10) THEN left(t, length(t) - 1) ELSE t END AS body FROM f)
SELECT file_name, CAST(generate_subscripts(string_split(body, chr(10)), 1) AS INTEGER) AS line_no,
       unnest(string_split(body, chr(10))) AS line
FROM g WHERE body IS NOT NULL
