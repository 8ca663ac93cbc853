SELECT e.id, e.position, p.name
FROM sale_staff e JOIN sale_positions p ON p.id = e.position
WHERE p.name IS NOT NULL AND strpos(p.name, '服务代表') > 0
