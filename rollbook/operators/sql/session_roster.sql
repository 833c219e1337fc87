-- Every enrolled student of each session's course.
SELECT a.session_id, s.student_id, s.matric_no, s.full_name, s.level
FROM attendance_session a
JOIN (SELECT DISTINCT course_id, student_id FROM student_course) e ON e.course_id = a.course_id
JOIN student s ON s.student_id = e.student_id
