-- Each student's sorted course codes, repeats kept, empty when none.
SELECT s.student_id,
       coalesce((SELECT list_sort(list(c.course_code)) FROM student_course e JOIN course c ON c.course_id = e.course_id
                 WHERE e.student_id = s.student_id), []) AS course_codes
FROM student s
