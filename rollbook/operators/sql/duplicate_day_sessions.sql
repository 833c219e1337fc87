-- Courses with two or more sessions on one date.
SELECT course_id, session_date, count(DISTINCT session_id) AS sessions,
       list_sort(list(DISTINCT session_id)) AS session_ids, count(DISTINCT lecturer_id) AS creators
FROM attendance_session GROUP BY course_id, session_date HAVING count(DISTINCT session_id) >= 2
