-- Key values held by more than one stored row, for every primary and unique key.
SELECT 'department' AS table_name, 'unique:department_id' AS rule, CAST(department_id AS VARCHAR) AS row_key FROM department WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1
UNION ALL SELECT 'department', 'unique:department_name', department_name FROM department WHERE department_name IS NOT NULL GROUP BY department_name HAVING count(*) > 1
UNION ALL SELECT 'programme', 'unique:programme_id', CAST(programme_id AS VARCHAR) FROM programme WHERE programme_id IS NOT NULL GROUP BY programme_id HAVING count(*) > 1
UNION ALL SELECT 'programme', 'unique:programme_name', programme_name FROM programme WHERE programme_name IS NOT NULL GROUP BY programme_name HAVING count(*) > 1
UNION ALL SELECT 'app_user', 'unique:user_id', CAST(user_id AS VARCHAR) FROM app_user WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'app_user', 'unique:username', username FROM app_user WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'student', 'unique:student_id', CAST(student_id AS VARCHAR) FROM student WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
UNION ALL SELECT 'student', 'unique:matric_no', matric_no FROM student WHERE matric_no IS NOT NULL GROUP BY matric_no HAVING count(*) > 1
UNION ALL SELECT 'student', 'unique:email', email FROM student WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'student', 'unique:user_id', CAST(user_id AS VARCHAR) FROM student WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'lecturer', 'unique:lecturer_id', CAST(lecturer_id AS VARCHAR) FROM lecturer WHERE lecturer_id IS NOT NULL GROUP BY lecturer_id HAVING count(*) > 1
UNION ALL SELECT 'lecturer', 'unique:email', email FROM lecturer WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'lecturer', 'unique:user_id', CAST(user_id AS VARCHAR) FROM lecturer WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'administrator', 'unique:admin_id', CAST(admin_id AS VARCHAR) FROM administrator WHERE admin_id IS NOT NULL GROUP BY admin_id HAVING count(*) > 1
UNION ALL SELECT 'administrator', 'unique:email', email FROM administrator WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'administrator', 'unique:user_id', CAST(user_id AS VARCHAR) FROM administrator WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'course', 'unique:course_id', CAST(course_id AS VARCHAR) FROM course WHERE course_id IS NOT NULL GROUP BY course_id HAVING count(*) > 1
UNION ALL SELECT 'course', 'unique:course_code', course_code FROM course WHERE course_code IS NOT NULL GROUP BY course_code HAVING count(*) > 1
UNION ALL SELECT 'student_course', 'unique:student_course_id', CAST(student_course_id AS VARCHAR) FROM student_course WHERE student_course_id IS NOT NULL GROUP BY student_course_id HAVING count(*) > 1
UNION ALL SELECT 'student_course', 'unique:student_id+course_id', CAST(student_id AS VARCHAR) || '|' || CAST(course_id AS VARCHAR) FROM student_course WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY student_id, course_id HAVING count(*) > 1
UNION ALL SELECT 'attendance_session', 'unique:session_id', CAST(session_id AS VARCHAR) FROM attendance_session WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL SELECT 'attendance_record', 'unique:attendance_id', CAST(attendance_id AS VARCHAR) FROM attendance_record WHERE attendance_id IS NOT NULL GROUP BY attendance_id HAVING count(*) > 1
UNION ALL SELECT 'attendance_record', 'unique:session_id+student_id', CAST(session_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR) FROM attendance_record WHERE session_id IS NOT NULL AND student_id IS NOT NULL GROUP BY session_id, student_id HAVING count(*) > 1
