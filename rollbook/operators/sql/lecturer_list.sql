-- Lecturers ranked by name, then id.
SELECT lecturer_id, full_name, email, user_id,
       CAST(row_number() OVER (ORDER BY full_name NULLS LAST, lecturer_id) AS INTEGER) AS rank
FROM lecturer
