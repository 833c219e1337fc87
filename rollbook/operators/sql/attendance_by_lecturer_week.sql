-- Present share per lecturer and week, over the sessions each lecturer created.
WITH weekly AS (
  SELECT lecturer_id, CAST(date_trunc('week', session_date) AS DATE) AS week_start, session_id FROM attendance_session
), marked AS (
  SELECT DISTINCT attendance_id, session_id, status FROM attendance_record
)
SELECT w.lecturer_id, (SELECT min(l.full_name) FROM lecturer l WHERE l.lecturer_id = w.lecturer_id) AS full_name, w.week_start,
       count(DISTINCT w.session_id) AS sessions, count(m.attendance_id) AS marks,
       count(m.attendance_id) FILTER (m.status = 'Present') AS present,
       count(m.attendance_id) FILTER (m.status = 'Present') / nullif(count(m.attendance_id), 0) AS present_share
FROM weekly w LEFT JOIN marked m ON m.session_id = w.session_id
GROUP BY w.lecturer_id, w.week_start
