"""The CSV export matches a reference CSV writer byte for byte, part by part."""

import csv
import glob
import io
import os
import tempfile

from rollbook.plans.reports import eligibility_report_export

COLUMNS = [
    "matric_no", "full_name", "department", "programme", "level", "course_code", "course_title",
    "total_sessions", "sessions_present", "attendance_percent", "eligible",
]


def _line(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n").writerow(["" if v is None else v for v in values])
    return buf.getvalue()


def test_export_bytes_and_order(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = tempfile.mkdtemp(prefix="export-test-")
        rows = eligibility_report_export(spark, os.path.join(data_dir, "odd"), out=out).collect()
        parts = sorted(glob.glob(f"{out}/eligibility_report.csv/part-*.csv"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) > 1
    header = _line(COLUMNS)
    body = ""
    for path in parts:
        text = open(path, "rb").read().decode("utf-8")
        assert text.startswith(header)
        body += text[len(header):]
    assert body == "".join(_line(r) for r in rows)
    keys = [((r.department is None, r.department), (r.course_code is None, r.course_code), (r.full_name is None, r.full_name)) for r in rows]
    assert keys == sorted(keys)
