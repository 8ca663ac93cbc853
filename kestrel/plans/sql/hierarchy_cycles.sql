-- Rows whose manager walk returns to themselves; the cycle's size and smallest id.
WITH RECURSIVE links AS (
  SELECT e.id, e.top_id FROM sale_staff e WHERE EXISTS (SELECT 1 FROM sale_staff m WHERE m.id = e.top_id)),
walk(id, node, distance, path) AS (
  SELECT id, top_id, 1, [id] FROM links
  UNION ALL
  SELECT w.id, l.top_id, w.distance + 1, list_append(w.path, w.node)
  FROM walk w JOIN links l ON l.id = w.node
  WHERE NOT list_contains(w.path, w.node))
SELECT id, CAST(distance AS INTEGER) AS cycle_length, list_min(path) AS cycle_id FROM walk WHERE node = id
