-- Stored marks per session with matric number and name, ranked by name.
SELECT m.attendance_id, m.session_id, m.student_id, s.matric_no, s.full_name, m.status, m.recorded_at,
       CAST(row_number() OVER (PARTITION BY m.session_id
            ORDER BY s.full_name NULLS LAST, s.matric_no NULLS LAST, m.attendance_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM attendance_record) m JOIN student s ON s.student_id = m.student_id
