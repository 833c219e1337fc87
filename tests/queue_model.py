"""The change queue applied one request at a time to tables held as dicts.

Rows are keyed by id.  Marks are keyed by (session, student) and enrolments by
(student, course), because their own ids may be given in another order.
"""

from __future__ import annotations

import datetime as dt
import re

ROLES = ("Administrator", "Lecturer", "Student")


class Refused(Exception):
    """The request fails with this error."""


def refuse_if(condition, message):
    if condition:
        raise Refused(message)


class Campus:
    def __init__(self, tables):
        def rows(name, key):
            return {r[key]: r.asDict() for r in tables[name].collect()}

        self.department, self.programme = rows("department", "department_id"), rows("programme", "programme_id")
        self.user, self.student = rows("app_user", "user_id"), rows("student", "student_id")
        self.lecturer, self.admin = rows("lecturer", "lecturer_id"), rows("administrator", "admin_id")
        self.course, self.session = rows("course", "course_id"), rows("attendance_session", "session_id")
        self.enrolled = {(r.student_id, r.course_id) for r in tables["student_course"].collect()}
        self.marks = {(r.session_id, r.student_id): r.status for r in tables["attendance_record"].collect()}
        self.last = {name: max(getattr(self, name), default=0) for name in ("department", "programme", "user", "lecturer", "course", "session")}

    def add(self, table, row):
        self.last[table] += 1
        getattr(self, table)[self.last[table]] = row
        return self.last[table]

    def apply(self, r):
        """(seq, error) of one request."""
        try:
            getattr(self, r.kind)(r, r.args)
            return r.seq, None
        except Refused as error:
            return r.seq, str(error)

    @staticmethod
    def taken(table, column, value, but=None):
        return any(row[column] == value for key, row in table.items() if key != but)

    def add_department(self, r, a):
        name = (a.name or "").strip()
        refuse_if(not name, "Department name is required.")
        refuse_if(self.taken(self.department, "department_name", name), "duplicate_name")
        self.add("department", {"department_name": name})

    def add_programme(self, r, a):
        name = (a.name or "").strip()
        refuse_if(not name, "Programme name is required.")
        refuse_if(a.parent_id is None, "Department is required.")
        refuse_if(self.taken(self.programme, "programme_name", name), "duplicate_name")
        refuse_if(a.parent_id not in self.department, "unknown_parent")
        self.add("programme", {"programme_name": name, "department_id": a.parent_id})

    def add_course(self, r, a):
        code, title = (a.course_code or "").strip(), (a.course_title or "").strip()
        refuse_if(not code, "course_code is required")
        refuse_if(not title, "course_title is required")
        refuse_if(a.lecturer_id is None, "lecturer_id is required")
        refuse_if(self.taken(self.course, "course_code", code), "duplicate_name")
        refuse_if(a.lecturer_id not in self.lecturer, "unknown_parent")
        self.add("course", {"course_code": code, "course_title": title, "lecturer_id": a.lecturer_id})

    def create_account(self, r, a):
        refuse_if(a.role not in ROLES, "Invalid role.")
        teaches = a.role == "Lecturer"
        refuse_if(teaches and not (a.full_name or "").strip(), "Full name is required for Lecturer accounts.")
        refuse_if(teaches and "@" not in (a.email or ""), "A valid email is required for Lecturer accounts.")
        refuse_if(self.taken(self.user, "username", a.username), "duplicate_username")
        refuse_if(teaches and self.taken(self.lecturer, "email", a.email.strip()), "duplicate_email")
        user = self.add("user", {"username": a.username, "role": a.role, "status": "inactive" if a.is_active is False else "active"})
        if teaches:
            self.add("lecturer", {"full_name": a.full_name.strip(), "email": a.email.strip(), "user_id": user})

    def _set(self, r, **values):
        if r.target_id in self.user:
            self.user[r.target_id].update(values)

    def deactivate_user(self, r, a):
        self._set(r, status="inactive")

    def reactivate_user(self, r, a):
        self._set(r, status="active")

    def set_role(self, r, a):
        refuse_if(a.role not in ROLES, "Invalid role.")
        self._set(r, role=a.role)

    def rename_user(self, r, a):
        name = (a.username or "").strip()
        refuse_if(not name, "Username is required.")
        refuse_if(r.target_id in self.user and self.taken(self.user, "username", name, r.target_id), "duplicate_username")
        self._set(r, username=name)

    def _patch(self, table, r, a, values):
        refuse_if(not values and not a.full_name and not a.email, "no_fields")
        if r.target_id not in table:
            return
        if a.email:
            refuse_if(self.taken(table, "email", a.email.strip(), r.target_id), "duplicate_email")
            values["email"] = a.email.strip()
        if a.full_name:
            values["full_name"] = a.full_name.strip()
        table[r.target_id].update(values)

    def patch_student(self, r, a):
        refuse_if(a.email and "@" not in a.email, "Email looks invalid.")
        values = {}
        if a.level is not None:
            refuse_if(not re.fullmatch(r"\s*[+-]?[0-9]+\s*", a.level), "level_not_a_number")
            refuse_if(int(a.level) not in (100, 200, 300, 400, 500), "Level must be one of 100, 200, 300, 400, 500.")
            values["level"] = int(a.level)
        if a.programme_name:
            found = [key for key, row in self.programme.items() if row["programme_name"] == a.programme_name]
            refuse_if(not found, f"Programme '{a.programme_name}' not found.")
            values["programme_id"] = min(found)
        self._patch(self.student, r, a, values)

    def patch_lecturer(self, r, a):
        refuse_if(a.email and "@" not in a.email, "Email looks invalid.")
        self._patch(self.lecturer, r, a, {})

    def patch_admin(self, r, a):
        refuse_if(a.email and "@" not in a.email, "Email looks invalid.")
        self._patch(self.admin, r, a, {})

    def create_session(self, r, a):
        try:
            day = dt.date.fromisoformat((a.session_date or "")[:10])
        except ValueError:
            raise Refused("invalid_date") from None
        refuse_if(a.course_id not in self.course, "unknown_course")
        refuse_if(a.lecturer_id not in self.lecturer, "unknown_lecturer")
        self.add("session", {"course_id": a.course_id, "lecturer_id": a.lecturer_id, "session_date": day})

    def reassign_course(self, r, a):
        refuse_if(a.lecturer_id not in self.lecturer, "unknown_lecturer")
        if r.target_id in self.course:
            self.course[r.target_id]["lecturer_id"] = a.lecturer_id

    def sync_courses(self, r, a):
        wanted = set()
        for code in filter(None, ((c or "").strip() for c in a.course_codes or [])):
            found = [key for key, row in self.course.items() if row["course_code"] == code]
            refuse_if(not found, f"Course code '{code}' not found.")
            wanted.add(min(found))
        refuse_if(wanted and r.target_id not in self.student, "unknown_student")
        self.enrolled = {(s, c) for s, c in self.enrolled if s != r.target_id} | {(r.target_id, c) for c in wanted}

    def override_mark(self, r, a):
        refuse_if(a.status not in ("Present", "Absent"), "status must be 'Present' or 'Absent'")
        refuse_if(a.session_id not in self.session, f"Session {a.session_id} does not exist. Cannot mark attendance.")
        refuse_if(r.target_id not in self.student, "unknown_student")
        self.marks[a.session_id, r.target_id] = a.status

    def delete_user(self, r, a):
        if r.target_id not in self.user:
            return
        teachers = {key for key, row in self.lecturer.items() if row["user_id"] == r.target_id}
        refuse_if(any(row["lecturer_id"] in teachers for table in (self.course, self.session) for row in table.values()), "restricted")
        gone = {key for key, row in self.student.items() if row["user_id"] == r.target_id}
        self.enrolled = {pair for pair in self.enrolled if pair[0] not in gone}
        self.marks = {pair: status for pair, status in self.marks.items() if pair[1] not in gone}
        for table in (self.student, self.lecturer, self.admin):
            for key in [key for key, row in table.items() if row["user_id"] == r.target_id]:
                del table[key]
        del self.user[r.target_id]

    def delete_department(self, r, a):
        refuse_if(r.target_id in self.department and self.taken(self.programme, "department_id", r.target_id), "has_programmes")
        self.department.pop(r.target_id, None)

    def delete_programme(self, r, a):
        refuse_if(r.target_id in self.programme and self.taken(self.student, "programme_id", r.target_id), "has_students")
        self.programme.pop(r.target_id, None)

    def state(self):
        """Everything that can be compared: ids with their values."""
        fields = {
            "department": ["department_name"],
            "programme": ["programme_name", "department_id"],
            "user": ["username", "role", "status"],
            "student": ["full_name", "email", "level", "programme_id"],
            "lecturer": ["full_name", "email", "user_id"],
            "admin": ["full_name", "email"],
            "course": ["course_code", "lecturer_id"],
            "session": ["course_id", "lecturer_id", "session_date"],
        }
        rows = {name: {key: [row[c] for c in columns] for key, row in getattr(self, name).items()} for name, columns in fields.items()}
        return rows | {"enrolled": self.enrolled, "marks": self.marks}
