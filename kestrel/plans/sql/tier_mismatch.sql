WITH c AS (
  SELECT e.id, e.top_id AS l1, a.top_id AS l2, b.top_id AS l3, c.top_id AS l4, d.top_id AS l5
  FROM sale_staff e
  JOIN sale_positions p ON p.id = e.position AND strpos(p.name, '服务代表') > 0
  LEFT JOIN sale_staff a ON a.id = e.top_id
  LEFT JOIN sale_staff b ON b.id = a.top_id
  LEFT JOIN sale_staff c ON c.id = b.top_id
  LEFT JOIN sale_staff d ON d.id = c.top_id),
l AS (SELECT id, 1 AS level, '5' AS expected_position, l1 AS found_id FROM c
      UNION ALL SELECT id, 2, '4', l2 FROM c UNION ALL SELECT id, 3, '3', l3 FROM c
      UNION ALL SELECT id, 4, '2', l4 FROM c UNION ALL SELECT id, 5, '1', l5 FROM c)
SELECT l.id, CAST(l.level AS INTEGER) AS level, l.expected_position, l.found_id, s.position AS found_position
FROM l LEFT JOIN sale_staff s ON s.id = l.found_id
WHERE s.id IS NULL OR s.position IS DISTINCT FROM l.expected_position
