-- Stored values breaking a NULL, length or allowed-value rule.
SELECT DISTINCT * FROM (
  SELECT 'department' AS table_name, 'not_null:department_id' AS rule, CAST(department_id AS VARCHAR) AS row_key FROM department WHERE department_id IS NULL
  UNION ALL SELECT 'department' AS table_name, 'not_null:department_name' AS rule, CAST(department_id AS VARCHAR) AS row_key FROM department WHERE department_name IS NULL
  UNION ALL SELECT 'department', 'too_long:department_name', CAST(department_id AS VARCHAR) FROM department WHERE length(department_name) > 100
  UNION ALL SELECT 'programme' AS table_name, 'not_null:programme_id' AS rule, CAST(programme_id AS VARCHAR) AS row_key FROM programme WHERE programme_id IS NULL
  UNION ALL SELECT 'programme' AS table_name, 'not_null:programme_name' AS rule, CAST(programme_id AS VARCHAR) AS row_key FROM programme WHERE programme_name IS NULL
  UNION ALL SELECT 'programme' AS table_name, 'not_null:department_id' AS rule, CAST(programme_id AS VARCHAR) AS row_key FROM programme WHERE department_id IS NULL
  UNION ALL SELECT 'programme', 'too_long:programme_name', CAST(programme_id AS VARCHAR) FROM programme WHERE length(programme_name) > 150
  UNION ALL SELECT 'app_user' AS table_name, 'not_null:user_id' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM app_user WHERE user_id IS NULL
  UNION ALL SELECT 'app_user' AS table_name, 'not_null:username' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM app_user WHERE username IS NULL
  UNION ALL SELECT 'app_user' AS table_name, 'not_null:role' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM app_user WHERE role IS NULL
  UNION ALL SELECT 'app_user' AS table_name, 'not_null:status' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM app_user WHERE status IS NULL
  UNION ALL SELECT 'app_user' AS table_name, 'not_null:created_at' AS rule, CAST(user_id AS VARCHAR) AS row_key FROM app_user WHERE created_at IS NULL
  UNION ALL SELECT 'app_user', 'too_long:username', CAST(user_id AS VARCHAR) FROM app_user WHERE length(username) > 50
  UNION ALL SELECT 'app_user', 'too_long:password_hash', CAST(user_id AS VARCHAR) FROM app_user WHERE length(password_hash) > 255
  UNION ALL SELECT 'app_user', 'too_long:role', CAST(user_id AS VARCHAR) FROM app_user WHERE length(role) > 20
  UNION ALL SELECT 'app_user', 'too_long:status', CAST(user_id AS VARCHAR) FROM app_user WHERE length(status) > 10
  UNION ALL SELECT 'app_user', 'role', CAST(user_id AS VARCHAR) FROM app_user WHERE role IS NOT NULL AND role NOT IN ('Administrator', 'Lecturer', 'Student')
  UNION ALL SELECT 'app_user', 'account_status', CAST(user_id AS VARCHAR) FROM app_user WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive')
  UNION ALL SELECT 'student' AS table_name, 'not_null:student_id' AS rule, CAST(student_id AS VARCHAR) AS row_key FROM student WHERE student_id IS NULL
  UNION ALL SELECT 'student' AS table_name, 'not_null:matric_no' AS rule, CAST(student_id AS VARCHAR) AS row_key FROM student WHERE matric_no IS NULL
  UNION ALL SELECT 'student' AS table_name, 'not_null:full_name' AS rule, CAST(student_id AS VARCHAR) AS row_key FROM student WHERE full_name IS NULL
  UNION ALL SELECT 'student' AS table_name, 'not_null:email' AS rule, CAST(student_id AS VARCHAR) AS row_key FROM student WHERE email IS NULL
  UNION ALL SELECT 'student' AS table_name, 'not_null:programme_id' AS rule, CAST(student_id AS VARCHAR) AS row_key FROM student WHERE programme_id IS NULL
  UNION ALL SELECT 'student' AS table_name, 'not_null:user_id' AS rule, CAST(student_id AS VARCHAR) AS row_key FROM student WHERE user_id IS NULL
  UNION ALL SELECT 'student' AS table_name, 'not_null:level' AS rule, CAST(student_id AS VARCHAR) AS row_key FROM student WHERE level IS NULL
  UNION ALL SELECT 'student', 'too_long:matric_no', CAST(student_id AS VARCHAR) FROM student WHERE length(matric_no) > 20
  UNION ALL SELECT 'student', 'too_long:full_name', CAST(student_id AS VARCHAR) FROM student WHERE length(full_name) > 150
  UNION ALL SELECT 'student', 'too_long:email', CAST(student_id AS VARCHAR) FROM student WHERE length(email) > 150
  UNION ALL SELECT 'student', 'level', CAST(student_id AS VARCHAR) FROM student WHERE level IS NOT NULL AND level NOT IN (100, 200, 300, 400, 500)
  UNION ALL SELECT 'lecturer' AS table_name, 'not_null:lecturer_id' AS rule, CAST(lecturer_id AS VARCHAR) AS row_key FROM lecturer WHERE lecturer_id IS NULL
  UNION ALL SELECT 'lecturer' AS table_name, 'not_null:full_name' AS rule, CAST(lecturer_id AS VARCHAR) AS row_key FROM lecturer WHERE full_name IS NULL
  UNION ALL SELECT 'lecturer' AS table_name, 'not_null:email' AS rule, CAST(lecturer_id AS VARCHAR) AS row_key FROM lecturer WHERE email IS NULL
  UNION ALL SELECT 'lecturer' AS table_name, 'not_null:user_id' AS rule, CAST(lecturer_id AS VARCHAR) AS row_key FROM lecturer WHERE user_id IS NULL
  UNION ALL SELECT 'lecturer', 'too_long:full_name', CAST(lecturer_id AS VARCHAR) FROM lecturer WHERE length(full_name) > 150
  UNION ALL SELECT 'lecturer', 'too_long:email', CAST(lecturer_id AS VARCHAR) FROM lecturer WHERE length(email) > 150
  UNION ALL SELECT 'administrator' AS table_name, 'not_null:admin_id' AS rule, CAST(admin_id AS VARCHAR) AS row_key FROM administrator WHERE admin_id IS NULL
  UNION ALL SELECT 'administrator' AS table_name, 'not_null:full_name' AS rule, CAST(admin_id AS VARCHAR) AS row_key FROM administrator WHERE full_name IS NULL
  UNION ALL SELECT 'administrator' AS table_name, 'not_null:email' AS rule, CAST(admin_id AS VARCHAR) AS row_key FROM administrator WHERE email IS NULL
  UNION ALL SELECT 'administrator' AS table_name, 'not_null:user_id' AS rule, CAST(admin_id AS VARCHAR) AS row_key FROM administrator WHERE user_id IS NULL
  UNION ALL SELECT 'administrator', 'too_long:full_name', CAST(admin_id AS VARCHAR) FROM administrator WHERE length(full_name) > 150
  UNION ALL SELECT 'administrator', 'too_long:email', CAST(admin_id AS VARCHAR) FROM administrator WHERE length(email) > 150
  UNION ALL SELECT 'course' AS table_name, 'not_null:course_id' AS rule, CAST(course_id AS VARCHAR) AS row_key FROM course WHERE course_id IS NULL
  UNION ALL SELECT 'course' AS table_name, 'not_null:course_code' AS rule, CAST(course_id AS VARCHAR) AS row_key FROM course WHERE course_code IS NULL
  UNION ALL SELECT 'course' AS table_name, 'not_null:course_title' AS rule, CAST(course_id AS VARCHAR) AS row_key FROM course WHERE course_title IS NULL
  UNION ALL SELECT 'course' AS table_name, 'not_null:lecturer_id' AS rule, CAST(course_id AS VARCHAR) AS row_key FROM course WHERE lecturer_id IS NULL
  UNION ALL SELECT 'course', 'too_long:course_code', CAST(course_id AS VARCHAR) FROM course WHERE length(course_code) > 20
  UNION ALL SELECT 'course', 'too_long:course_title', CAST(course_id AS VARCHAR) FROM course WHERE length(course_title) > 150
  UNION ALL SELECT 'student_course' AS table_name, 'not_null:student_course_id' AS rule, CAST(student_course_id AS VARCHAR) AS row_key FROM student_course WHERE student_course_id IS NULL
  UNION ALL SELECT 'student_course' AS table_name, 'not_null:student_id' AS rule, CAST(student_course_id AS VARCHAR) AS row_key FROM student_course WHERE student_id IS NULL
  UNION ALL SELECT 'student_course' AS table_name, 'not_null:course_id' AS rule, CAST(student_course_id AS VARCHAR) AS row_key FROM student_course WHERE course_id IS NULL
  UNION ALL SELECT 'student_course' AS table_name, 'not_null:registered_at' AS rule, CAST(student_course_id AS VARCHAR) AS row_key FROM student_course WHERE registered_at IS NULL
  UNION ALL SELECT 'attendance_session' AS table_name, 'not_null:session_id' AS rule, CAST(session_id AS VARCHAR) AS row_key FROM attendance_session WHERE session_id IS NULL
  UNION ALL SELECT 'attendance_session' AS table_name, 'not_null:course_id' AS rule, CAST(session_id AS VARCHAR) AS row_key FROM attendance_session WHERE course_id IS NULL
  UNION ALL SELECT 'attendance_session' AS table_name, 'not_null:lecturer_id' AS rule, CAST(session_id AS VARCHAR) AS row_key FROM attendance_session WHERE lecturer_id IS NULL
  UNION ALL SELECT 'attendance_session' AS table_name, 'not_null:session_date' AS rule, CAST(session_id AS VARCHAR) AS row_key FROM attendance_session WHERE session_date IS NULL
  UNION ALL SELECT 'attendance_session' AS table_name, 'not_null:created_at' AS rule, CAST(session_id AS VARCHAR) AS row_key FROM attendance_session WHERE created_at IS NULL
  UNION ALL SELECT 'attendance_record' AS table_name, 'not_null:attendance_id' AS rule, CAST(attendance_id AS VARCHAR) AS row_key FROM attendance_record WHERE attendance_id IS NULL
  UNION ALL SELECT 'attendance_record' AS table_name, 'not_null:session_id' AS rule, CAST(attendance_id AS VARCHAR) AS row_key FROM attendance_record WHERE session_id IS NULL
  UNION ALL SELECT 'attendance_record' AS table_name, 'not_null:student_id' AS rule, CAST(attendance_id AS VARCHAR) AS row_key FROM attendance_record WHERE student_id IS NULL
  UNION ALL SELECT 'attendance_record' AS table_name, 'not_null:status' AS rule, CAST(attendance_id AS VARCHAR) AS row_key FROM attendance_record WHERE status IS NULL
  UNION ALL SELECT 'attendance_record' AS table_name, 'not_null:recorded_at' AS rule, CAST(attendance_id AS VARCHAR) AS row_key FROM attendance_record WHERE recorded_at IS NULL
  UNION ALL SELECT 'attendance_record', 'too_long:status', CAST(attendance_id AS VARCHAR) FROM attendance_record WHERE length(status) > 10
  UNION ALL SELECT 'attendance_record', 'mark_status', CAST(attendance_id AS VARCHAR) FROM attendance_record WHERE status IS NOT NULL AND status NOT IN ('Absent', 'Present')
)
