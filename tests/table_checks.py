"""Reading the test tables with DuckDB, and comparing results in any order."""

import os

import duckdb

TABLES = (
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
    "upload_record",
    "change_request",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows):
    """Order-free comparison form: floats rounded to 9 places, NULL kept."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
