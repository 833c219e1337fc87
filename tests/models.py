"""Plain-Python sequential models of the import rules, used as test oracles.

They loop over records one at a time in upload order, exactly as a
single-threaded application would, so the parallel Spark versions can be
compared with them on the same tables.
"""

from __future__ import annotations

import pandas as pd

REQUIRED = ["matric_no", "full_name", "email", "programme", "level", "username", "password", "courses"]
LEVELS = {100, 200, 300, 400, 500}


def _header(cells):
    return [c[1:] if isinstance(c, str) and c.startswith("\ufeff") else c for c in (cells if cells is not None else [])]


def _by_name(header, cells):
    row = {}
    cells = list(cells) if cells is not None else []
    for i, name in enumerate(header):
        row[name] = cells[i] if i < len(cells) else None
    return row


def _files(upload: pd.DataFrame, kind: str):
    up = upload[upload.file_kind == kind].drop_duplicates(["file_id", "record_no"])
    for file_id, grp in up.groupby("file_id"):
        grp = grp.sort_values("record_no")
        head = grp[grp.record_no == 1]
        header = _header(head.iloc[0].cells) if len(head) else []
        first = grp.iloc[0]
        yield file_id, first.uploaded_at, header, grp[grp.record_no >= 2]


def attendance_outcomes(upload, student, sessions):
    matric_to_id = student.groupby("matric_no").student_id.min().to_dict()
    known = set(sessions.session_id)
    out = []
    for file_id, _, header, data in _files(upload, "attendance"):
        for rec in data.itertuples():
            session_id = rec.session_id
            row = _by_name(header, rec.cells)
            m = (row.get("matric_no") if "matric_no" in header else None) or row.get("matric_number") or ""
            m = m.strip()
            status = (row.get("status") or "").strip()
            if m == "":
                err = "missing matric_no"
            elif m not in matric_to_id:
                err = "matric_no not found"
            elif status not in ("Present", "Absent"):
                err = f"Invalid status '{status}'. Allowed values: ['Absent', 'Present']"
            elif session_id not in known:
                sid = "None" if pd.isna(session_id) else int(session_id)
                err = f"Session {sid} does not exist. Cannot mark attendance."
            else:
                err = None
            out.append((int(file_id), int(rec.record_no), None if pd.isna(session_id) else int(session_id), m, err is None, err))
    return out


def _is_int(text):
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    return body.isdigit() and body.isascii()


def registration_outcomes(upload, app_user, student, programme, course):
    taken_u = set(app_user.username)
    taken_m = set(student.matric_no)
    taken_e = set(student.email)
    exact = programme.groupby("programme_name").programme_id.min().to_dict()
    folded = programme.assign(k=programme.programme_name.str.lower()).groupby("k").programme_id.min().to_dict()
    codes_known = set(course.course_code)
    out = []
    jobs = []
    for file_id, _, header, data in _files(upload, "registration"):
        missing = [n for n in REQUIRED if n not in header]
        if missing:
            out.append((int(file_id), 0, None, False, f"CSV missing columns: {missing}"))
            continue
        for rec in data.itertuples():
            jobs.append((rec.uploaded_at, int(file_id), int(rec.record_no), _by_name(header, rec.cells)))
    jobs.sort(key=lambda j: (j[0], j[1], j[2]))
    for _, file_id, record_no, row in jobs:
        g = {k: (row.get(k) or "") for k in REQUIRED}
        m, n, e, p, lv, u = (g[k].strip() for k in ("matric_no", "full_name", "email", "programme", "level", "username"))
        codes = [c.strip() for c in g["courses"].split(";") if c.strip()]
        msgs = []
        if not m:
            msgs.append("matric_no is required")
        if not n:
            msgs.append("full_name is required")
        if "@" not in e:
            msgs.append("email looks invalid")
        if not p:
            msgs.append("programme is required")
        if not _is_int(lv):
            msgs.append("level must be a number")
        elif int(lv) not in LEVELS:
            msgs.append("level must be one of [100, 200, 300, 400, 500]")
        if not u:
            msgs.append("username is required")
        if len(g["password"]) < 6:
            msgs.append("password must be at least 6 characters")
        if not codes:
            msgs.append("at least one course is required")
        err = "; ".join(msgs) or None
        if err is None and exact.get(p, folded.get(p.lower())) is None:
            err = f"programme '{g['programme']}' not found"
        if err is None:
            unknown = [c for c in codes if c not in codes_known]
            if unknown:
                err = f"course code '{unknown[0]}' not found"
        if err is None:
            if len(u) > 50:
                err = "value_too_long"
            elif u in taken_u:
                err = "duplicate_username"
            elif len(m) > 20 or len(n) > 150 or len(e) > 150:
                err = "value_too_long"
            elif m in taken_m:
                err = "duplicate_matric_no"
            elif e in taken_e:
                err = "duplicate_email"
            elif len(set(codes)) != len(codes):
                err = "duplicate_enrolment"
        if err is None:
            taken_u.add(u)
            taken_m.add(m)
            taken_e.add(e)
        out.append((file_id, record_no, u, err is None, err))
    return out
