-- Per course and ISO weekday: sessions, distinct marks, Present marks and the Present share.
SELECT a.course_id, CAST(isodow(a.session_date) AS INTEGER) AS weekday,
       count(DISTINCT a.session_id) AS sessions,
       count(DISTINCT m.attendance_id) AS marks,
       count(DISTINCT CASE WHEN m.status = 'Present' THEN m.attendance_id END) AS present,
       CASE WHEN count(DISTINCT m.attendance_id) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN m.status = 'Present' THEN m.attendance_id END) / count(DISTINCT m.attendance_id) END AS present_share
FROM attendance_session a LEFT JOIN attendance_record m ON m.session_id = a.session_id
GROUP BY a.course_id, isodow(a.session_date)
