SELECT e.id, m.id AS manager_id, m.top_id AS manager_top_id
FROM sale_staff e LEFT JOIN sale_staff m ON m.id = e.top_id
