-- Roster students with no mark at all for each session.
SELECT a.session_id, s.student_id, s.matric_no, s.full_name
FROM attendance_session a
JOIN (SELECT DISTINCT course_id, student_id FROM student_course) e ON e.course_id = a.course_id
JOIN student s ON s.student_id = e.student_id
WHERE NOT EXISTS (SELECT 1 FROM attendance_record m WHERE m.session_id = a.session_id AND m.student_id = s.student_id)
