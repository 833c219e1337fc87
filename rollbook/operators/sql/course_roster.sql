-- Enrolled students per course, ranked by name, matric number, id.
SELECT e.course_id, s.student_id, s.matric_no, s.full_name, s.level,
       CAST(row_number() OVER (PARTITION BY e.course_id
            ORDER BY s.full_name NULLS LAST, s.matric_no NULLS LAST, s.student_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT course_id, student_id FROM student_course) e JOIN student s ON s.student_id = e.student_id
