"""Table schemas and the relational rules of the attendance data model.

Everything here is plain data: Spark schemas for the stored tables, the
primary, unique and foreign keys, and the domain rules (lengths and allowed
values).  Operators read these lists instead of hard-coding table knowledge,
so the integrity checks, the cleanse job and the change operators agree on
one definition of a valid database.
"""

from __future__ import annotations

DEFAULT_THRESHOLD = 80.0

ROLES = ("Administrator", "Lecturer", "Student")
ACCOUNT_STATUSES = ("active", "inactive")
LEVELS = (100, 200, 300, 400, 500)
MARK_STATUSES = ("Absent", "Present")

# Spark DDL of every table, as read and written.
SCHEMAS: dict[str, str] = {
    "department": "department_id BIGINT, department_name STRING",
    "programme": "programme_id BIGINT, programme_name STRING, department_id BIGINT",
    "app_user": (
        "user_id BIGINT, username STRING, password_hash STRING, role STRING, "
        "status STRING, created_at TIMESTAMP_NTZ"
    ),
    "student": (
        "student_id BIGINT, matric_no STRING, full_name STRING, email STRING, "
        "programme_id BIGINT, user_id BIGINT, level INT"
    ),
    "lecturer": "lecturer_id BIGINT, full_name STRING, email STRING, user_id BIGINT",
    "administrator": "admin_id BIGINT, full_name STRING, email STRING, user_id BIGINT",
    "course": "course_id BIGINT, course_code STRING, course_title STRING, lecturer_id BIGINT",
    "student_course": (
        "student_course_id BIGINT, student_id BIGINT, course_id BIGINT, registered_at TIMESTAMP_NTZ"
    ),
    "attendance_session": (
        "session_id BIGINT, course_id BIGINT, lecturer_id BIGINT, session_date DATE, "
        "created_at TIMESTAMP_NTZ"
    ),
    "attendance_record": (
        "attendance_id BIGINT, session_id BIGINT, student_id BIGINT, status STRING, "
        "recorded_at TIMESTAMP_NTZ"
    ),
    "upload_record": (
        "file_id BIGINT, file_kind STRING, session_id BIGINT, uploaded_by BIGINT, "
        "uploaded_at TIMESTAMP_NTZ, record_no INT, cells ARRAY<STRING>"
    ),
    "portal_upload": (
        "file_id BIGINT, session_id BIGINT, uploaded_by BIGINT, uploaded_at TIMESTAMP_NTZ, "
        "record_no INT, cells ARRAY<STRING>"
    ),
    "system_setting": "setting_id BIGINT, attendance_threshold DECIMAL(5,2), updated_at TIMESTAMP_NTZ",
    "change_request": (
        "seq BIGINT, requested_at TIMESTAMP_NTZ, requested_by BIGINT, kind STRING, "
        "target_id BIGINT, args STRUCT<full_name: STRING, email: STRING, level: STRING, "
        "programme_name: STRING, username: STRING, password: STRING, role: STRING, "
        "is_active: BOOLEAN, course_codes: ARRAY<STRING>, course_code: STRING, "
        "course_title: STRING, name: STRING, parent_id: BIGINT, lecturer_id: BIGINT, "
        "course_id: BIGINT, session_id: BIGINT, session_date: STRING, status: STRING, "
        "threshold: STRING>"
    ),
}


def column_names(table: str) -> list[str]:
    """Top-level column names of a table, in order."""
    names, depth, start = [], 0, 0
    ddl = SCHEMAS[table]
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


# The ten tables that make up the stored database, parents before children.
STORED_TABLES = (
    "department",
    "programme",
    "app_user",
    "student",
    "lecturer",
    "administrator",
    "course",
    "student_course",
    "attendance_session",
    "attendance_record",
)

# First column of every stored table is its primary key.
PRIMARY_KEY = {name: column_names(name)[0] for name in SCHEMAS}

# Unique keys besides the primary key (column tuples), per table.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "department": (("department_name",),),
    "programme": (("programme_name",),),
    "app_user": (("username",),),
    "student": (("matric_no",), ("email",), ("user_id",)),
    "lecturer": (("email",), ("user_id",)),
    "administrator": (("email",), ("user_id",)),
    "course": (("course_code",),),
    "student_course": (("student_id", "course_id"),),
    "attendance_session": (),
    "attendance_record": (("session_id", "student_id"),),
}

# Foreign keys: (child table, column, parent table, on delete).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("programme", "department_id", "department", "restrict"),
    ("student", "programme_id", "programme", "restrict"),
    ("student", "user_id", "app_user", "cascade"),
    ("lecturer", "user_id", "app_user", "cascade"),
    ("administrator", "user_id", "app_user", "cascade"),
    ("course", "lecturer_id", "lecturer", "restrict"),
    ("student_course", "student_id", "student", "cascade"),
    ("student_course", "course_id", "course", "cascade"),
    ("attendance_session", "course_id", "course", "cascade"),
    ("attendance_session", "lecturer_id", "lecturer", "restrict"),
    ("attendance_record", "session_id", "attendance_session", "cascade"),
    ("attendance_record", "student_id", "student", "cascade"),
)

# Maximum lengths in code points of the VARCHAR columns.  Keys are
# (table, column); a table of None applies the limit to every table that has
# the column.
MAX_LENGTHS: dict[tuple[str | None, str], int] = {
    ("department", "department_name"): 100,
    ("programme", "programme_name"): 150,
    ("app_user", "username"): 50,
    ("app_user", "password_hash"): 255,
    ("app_user", "role"): 20,
    ("app_user", "status"): 10,
    ("student", "matric_no"): 20,
    (None, "full_name"): 150,
    (None, "email"): 150,
    ("course", "course_code"): 20,
    ("course", "course_title"): 150,
    ("attendance_record", "status"): 10,
}

# Columns that may hold NULL in stored tables.
NULLABLE = {("app_user", "password_hash")}

# Allowed-value rules: (table, column, rule name, allowed values).
ALLOWED_VALUES: tuple[tuple[str, str, str, tuple], ...] = (
    ("app_user", "role", "role", ROLES),
    ("app_user", "status", "account_status", ACCOUNT_STATUSES),
    ("student", "level", "level", LEVELS),
    ("attendance_record", "status", "mark_status", MARK_STATUSES),
)


def max_length(table: str, column: str) -> int | None:
    """Length limit of a column, or None when it has none."""
    return MAX_LENGTHS.get((table, column), MAX_LENGTHS.get((None, column)))
