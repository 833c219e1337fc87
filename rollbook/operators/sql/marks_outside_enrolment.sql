-- Marks whose student is not enrolled in the session's course.
SELECT DISTINCT m.attendance_id, m.session_id, m.student_id, a.course_id, m.status
FROM attendance_record m JOIN attendance_session a ON a.session_id = m.session_id
WHERE NOT EXISTS (SELECT 1 FROM student_course e WHERE e.student_id = m.student_id AND e.course_id = a.course_id)
