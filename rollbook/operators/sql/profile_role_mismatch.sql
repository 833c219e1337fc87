-- Profiles without an account or whose account has another role.
WITH p AS (
  SELECT 'student' AS profile_table, student_id AS profile_id, user_id, 'Student' AS want FROM student
  UNION ALL SELECT 'lecturer', lecturer_id, user_id, 'Lecturer' FROM lecturer
  UNION ALL SELECT 'administrator', admin_id, user_id, 'Administrator' FROM administrator
)
SELECT p.profile_table, p.profile_id, p.user_id, u.role AS account_role,
       CASE WHEN u.user_id IS NULL THEN 'no_account' ELSE 'role_mismatch' END AS problem
FROM p LEFT JOIN app_user u ON u.user_id = p.user_id
WHERE u.user_id IS NULL OR u.role IS DISTINCT FROM p.want
