"""rollbook: attendance and exam-eligibility analytics on Apache Spark.

The library turns the tables of a university attendance system (accounts,
profiles, courses, enrolments, class sessions, attendance marks, uploaded CSV
records and a queue of change requests) into reports, audits and new table
states.  Every operator is a function from DataFrames to DataFrames built on
Spark's DataFrame API, so Catalyst plans it and the work runs on executors.
"""

from rollbook.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
