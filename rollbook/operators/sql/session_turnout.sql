-- Per session: roster size, marked and present roster students, outsiders.
WITH roster AS (
  SELECT DISTINCT e.course_id, e.student_id FROM student_course e JOIN student s ON s.student_id = e.student_id
), marked AS (
  SELECT m.session_id, m.student_id, bool_or(m.status = 'Present') AS present FROM attendance_record m GROUP BY 1, 2
)
SELECT a.session_id, a.course_id, a.session_date,
  (SELECT count(*) FROM roster r WHERE r.course_id = a.course_id) AS enrolled,
  (SELECT count(*) FROM marked k JOIN roster r ON r.student_id = k.student_id AND r.course_id = a.course_id
     WHERE k.session_id = a.session_id) AS marked,
  (SELECT count(*) FROM marked k JOIN roster r ON r.student_id = k.student_id AND r.course_id = a.course_id
     WHERE k.session_id = a.session_id AND k.present) AS present,
  (SELECT count(*) FROM marked k WHERE k.session_id = a.session_id
     AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.student_id = k.student_id AND r.course_id = a.course_id)) AS outsiders,
  CASE WHEN (SELECT count(*) FROM roster r WHERE r.course_id = a.course_id) = 0 THEN NULL
       ELSE (SELECT count(*) FROM marked k JOIN roster r ON r.student_id = k.student_id AND r.course_id = a.course_id
               WHERE k.session_id = a.session_id AND k.present)
            / (SELECT count(*) FROM roster r WHERE r.course_id = a.course_id) END AS present_rate
FROM attendance_session a
