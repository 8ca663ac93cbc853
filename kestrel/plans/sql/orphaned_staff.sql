SELECT e.id, e.top_id, CASE WHEN e.top_id IS NULL THEN 'no_manager' ELSE 'missing_manager' END AS reason
FROM sale_staff e
WHERE e.top_id IS NULL OR NOT EXISTS (SELECT 1 FROM sale_staff m WHERE m.id = e.top_id)
