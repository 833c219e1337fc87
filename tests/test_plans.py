"""Physical plans of the read-only jobs stay inside Spark's JVM operators."""

import inspect

import pytest

from rollbook.plans import audits, listings, reports

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "Expand")
WRITES = {"eligibility_report_export", "early_warning_model"}

JOBS = sorted(
    (f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn)
    for m in (reports, listings, audits)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_") and name not in WRITES
)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_slow_operators(spark, small, name, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"
