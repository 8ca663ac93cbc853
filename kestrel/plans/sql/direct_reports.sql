SELECT m.id AS manager_id, r.id AS report_id, p.name AS report_title
FROM sale_staff r JOIN sale_staff m ON m.id = r.top_id
LEFT JOIN sale_positions p ON p.id = r.position
