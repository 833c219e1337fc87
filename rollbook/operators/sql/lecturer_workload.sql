-- Per lecturer: courses owned, sessions created, marks in them, students taught.
SELECT l.lecturer_id, l.full_name,
  (SELECT count(DISTINCT c.course_id) FROM course c WHERE c.lecturer_id = l.lecturer_id) AS courses_owned,
  (SELECT count(DISTINCT a.session_id) FROM attendance_session a WHERE a.lecturer_id = l.lecturer_id) AS sessions_created,
  (SELECT count(DISTINCT m.attendance_id) FROM attendance_record m JOIN attendance_session a ON a.session_id = m.session_id
     WHERE a.lecturer_id = l.lecturer_id) AS marks,
  (SELECT count(DISTINCT e.student_id) FROM student_course e JOIN course c ON c.course_id = e.course_id
     WHERE c.lecturer_id = l.lecturer_id) AS students
FROM lecturer l
