-- Departments ranked by name, then id.
SELECT department_id, department_name,
       CAST(row_number() OVER (ORDER BY department_name NULLS LAST, department_id) AS INTEGER) AS rank
FROM department
