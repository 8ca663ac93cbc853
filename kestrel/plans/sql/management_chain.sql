SELECT e.id, e.top_id AS supervisor_id, a.top_id AS city_manager_id, b.top_id AS area_manager_id,
       c.top_id AS region_manager_id, d.top_id AS director_id
FROM sale_staff e
JOIN sale_positions p ON p.id = e.position AND strpos(p.name, '服务代表') > 0
LEFT JOIN sale_staff a ON a.id = e.top_id
LEFT JOIN sale_staff b ON b.id = a.top_id
LEFT JOIN sale_staff c ON c.id = b.top_id
LEFT JOIN sale_staff d ON d.id = c.top_id
