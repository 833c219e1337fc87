-- Courses each sync request would add or remove against the stored enrolments.
WITH req AS (
  SELECT DISTINCT seq, target_id, args.course_codes AS codes FROM change_request WHERE kind = 'sync_courses'
), codes AS (
  SELECT r.seq, r.target_id, trim(c, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS code
  FROM req r, unnest(coalesce(r.codes, [])) AS u(c) WHERE c IS NOT NULL
), codes2 AS (SELECT * FROM codes WHERE code <> ''),
bad AS (SELECT DISTINCT seq FROM codes2 WHERE code NOT IN (SELECT course_code FROM course)),
good AS (SELECT seq, target_id FROM req WHERE seq NOT IN (SELECT seq FROM bad)),
wanted AS (
  SELECT DISTINCT c.seq, c.target_id AS student_id, k.course_id FROM codes2 c
  JOIN (SELECT course_code, min(course_id) AS course_id FROM course GROUP BY course_code) k ON k.course_code = c.code
  WHERE c.seq IN (SELECT seq FROM good)
), cur AS (
  SELECT DISTINCT g.seq, g.target_id AS student_id, e.course_id FROM good g JOIN student_course e ON e.student_id = g.target_id
)
SELECT seq, student_id, course_id, 'add' AS change FROM (SELECT * FROM wanted EXCEPT SELECT * FROM cur)
UNION ALL
SELECT seq, student_id, course_id, 'remove' FROM (SELECT * FROM cur EXCEPT SELECT * FROM wanted)
