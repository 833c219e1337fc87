-- Stored rows whose non-NULL reference has no parent row.
SELECT DISTINCT * FROM (
  SELECT 'programme' AS table_name, 'fk:department_id' AS rule, CAST(programme_id AS VARCHAR) AS row_key FROM programme
    WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM department WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'student', 'fk:programme_id', CAST(student_id AS VARCHAR) FROM student
    WHERE programme_id IS NOT NULL AND programme_id NOT IN (SELECT programme_id FROM programme WHERE programme_id IS NOT NULL)
  UNION ALL SELECT 'student', 'fk:user_id', CAST(student_id AS VARCHAR) FROM student
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_user WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'lecturer', 'fk:user_id', CAST(lecturer_id AS VARCHAR) FROM lecturer
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_user WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'administrator', 'fk:user_id', CAST(admin_id AS VARCHAR) FROM administrator
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_user WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'course', 'fk:lecturer_id', CAST(course_id AS VARCHAR) FROM course
    WHERE lecturer_id IS NOT NULL AND lecturer_id NOT IN (SELECT lecturer_id FROM lecturer WHERE lecturer_id IS NOT NULL)
  UNION ALL SELECT 'student_course', 'fk:student_id', CAST(student_course_id AS VARCHAR) FROM student_course
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)
  UNION ALL SELECT 'student_course', 'fk:course_id', CAST(student_course_id AS VARCHAR) FROM student_course
    WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM course WHERE course_id IS NOT NULL)
  UNION ALL SELECT 'attendance_session', 'fk:course_id', CAST(session_id AS VARCHAR) FROM attendance_session
    WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM course WHERE course_id IS NOT NULL)
  UNION ALL SELECT 'attendance_session', 'fk:lecturer_id', CAST(session_id AS VARCHAR) FROM attendance_session
    WHERE lecturer_id IS NOT NULL AND lecturer_id NOT IN (SELECT lecturer_id FROM lecturer WHERE lecturer_id IS NOT NULL)
  UNION ALL SELECT 'attendance_record', 'fk:session_id', CAST(attendance_id AS VARCHAR) FROM attendance_record
    WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM attendance_session WHERE session_id IS NOT NULL)
  UNION ALL SELECT 'attendance_record', 'fk:student_id', CAST(attendance_id AS VARCHAR) FROM attendance_record
    WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student WHERE student_id IS NOT NULL)
)
