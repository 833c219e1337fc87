-- Marks recorded more than 7 days after their session's date.
SELECT DISTINCT m.attendance_id, m.session_id, m.student_id, m.status, a.session_date, m.recorded_at,
       CAST(CAST(m.recorded_at AS DATE) - a.session_date AS INTEGER) AS days_late
FROM attendance_record m JOIN attendance_session a ON a.session_id = m.session_id
WHERE CAST(m.recorded_at AS DATE) - a.session_date > 7
