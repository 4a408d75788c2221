SELECT person AS label, count(DISTINCT employee_id)::BIGINT AS employees
FROM people WHERE person IS NOT NULL GROUP BY person HAVING count(DISTINCT employee_id) >= 2
