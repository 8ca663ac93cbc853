SELECT e.id, e.position, p.name FROM sale_staff e LEFT JOIN sale_positions p ON p.id = e.position
