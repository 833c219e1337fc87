-- Values offered by the report filters.
SELECT DISTINCT 'course_code' AS filter, course_code AS value FROM course WHERE lecturer_id IN (SELECT lecturer_id FROM lecturer)
UNION SELECT DISTINCT 'department', department_name FROM department
UNION SELECT 'level', v FROM (VALUES ('100'), ('200'), ('300'), ('400'), ('500')) t(v)
