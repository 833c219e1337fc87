-- Headline counts: accounts, lecturers, courses whose lecturer exists.
SELECT (SELECT count(DISTINCT user_id) FROM app_user) AS users,
       (SELECT count(DISTINCT lecturer_id) FROM lecturer) AS lecturers,
       (SELECT count(DISTINCT c.course_id) FROM course c WHERE c.lecturer_id IN (SELECT lecturer_id FROM lecturer)) AS courses
