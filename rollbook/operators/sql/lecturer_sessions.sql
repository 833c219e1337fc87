-- Sessions by creating lecturer, newest first.
SELECT a.lecturer_id, a.session_id, a.course_id, a.session_date, a.created_at, c.course_code, c.course_title,
       CAST(row_number() OVER (PARTITION BY a.lecturer_id
            ORDER BY a.session_date DESC NULLS LAST, a.created_at DESC NULLS LAST, a.session_id DESC) AS INTEGER) AS rank
FROM attendance_session a JOIN course c ON c.course_id = a.course_id
