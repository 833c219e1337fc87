"""CSV export of the eligibility report.

The export has the report's eleven display columns, a header line in every
part file, CR LF line ends, an empty cell for NULL (and for empty text), and
double quotes around values holding a comma, quote or line break, with inner
quotes doubled; other text is written unchanged, blanks included.  Rows are
range-partitioned on the report order and sorted within each part, so part
files follow one another in report order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` (already in its final order) as a folder of CSV parts."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
