-- Every account with the profile of its current role, or a flag that it is missing.
WITH codes AS (
  SELECT e.student_id, list_sort(list(c.course_code)) AS course_codes
  FROM student_course e JOIN course c ON c.course_id = e.course_id GROUP BY e.student_id
), prof AS (
  SELECT 'Student' AS r, s.user_id, s.student_id AS profile_id, s.matric_no, s.full_name, s.email, s.level,
         p.programme_name, coalesce(k.course_codes, []) AS course_codes
  FROM student s JOIN programme p ON p.programme_id = s.programme_id LEFT JOIN codes k ON k.student_id = s.student_id
  UNION ALL SELECT 'Lecturer', user_id, lecturer_id, NULL, full_name, email, NULL, NULL, NULL FROM lecturer
  UNION ALL SELECT 'Administrator', user_id, admin_id, NULL, full_name, email, NULL, NULL, NULL FROM administrator
)
SELECT u.user_id, u.username, u.role, coalesce(u.status = 'active', false) AS is_active,
       p.profile_id, p.matric_no, p.full_name, p.email, p.level, p.programme_name, p.course_codes,
       p.profile_id IS NULL AS profile_missing
FROM app_user u LEFT JOIN prof p ON p.user_id = u.user_id
  AND p.r = CASE WHEN u.role IN ('Student', 'Lecturer') THEN u.role ELSE 'Administrator' END
