-- Courses by current owner, ranked within the owner by code, then id.
SELECT lecturer_id, course_id, course_code, course_title,
       CAST(row_number() OVER (PARTITION BY lecturer_id ORDER BY course_code NULLS LAST, course_id) AS INTEGER) AS rank
FROM course
