-- Enrolments registered after some of their course's sessions took place.
SELECT e.student_course_id, e.student_id, e.course_id, e.registered_at,
       count(DISTINCT a.session_id) AS sessions_before,
       (SELECT count(DISTINCT x.session_id) FROM attendance_session x WHERE x.course_id = e.course_id) AS total_sessions,
       min(a.session_date) AS first_missed
FROM student_course e JOIN attendance_session a ON a.course_id = e.course_id
WHERE a.session_date < CAST(e.registered_at AS DATE)
GROUP BY e.student_course_id, e.student_id, e.course_id, e.registered_at
