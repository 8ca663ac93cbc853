SELECT e.id, ep.name, m.id AS top_id, mp.name AS top_position_name
FROM sale_staff e
LEFT JOIN sale_positions ep ON ep.id = e.position
LEFT JOIN sale_staff m ON m.id = e.top_id
LEFT JOIN sale_positions mp ON mp.id = m.position
