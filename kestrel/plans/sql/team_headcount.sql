WITH RECURSIVE links AS (
  SELECT e.id, e.top_id FROM sale_staff e WHERE EXISTS (SELECT 1 FROM sale_staff m WHERE m.id = e.top_id)),
walk(id, node, distance, path) AS (
  SELECT id, top_id, 1, [id] FROM links
  UNION ALL
  SELECT w.id, l.top_id, w.distance + 1, list_append(w.path, w.node)
  FROM walk w JOIN links l ON l.id = w.node
  WHERE NOT list_contains(w.path, w.node)),
closure AS (SELECT id, node AS ancestor_id FROM walk WHERE NOT list_contains(path, node))
SELECT s.id,
       (SELECT count(*) FROM sale_staff r WHERE r.top_id = s.id AND r.id <> s.id) AS direct_reports,
       (SELECT count(*) FROM closure c WHERE c.ancestor_id = s.id AND c.id <> s.id) AS total_reports
FROM sale_staff s
