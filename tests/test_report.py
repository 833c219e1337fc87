import rollbook.operators.report as R
from rollbook.sources.tables import load_tables


def test_report_plan_has_no_python_and_no_expand(spark, small):
    plan = R.eligibility_report(load_tables(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
