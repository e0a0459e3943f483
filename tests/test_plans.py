"""Physical plans of the main jobs: what they read and where they shuffle."""

from linkweave.plans import pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_one_aggregation_exchange(spark, data_root):
    plan = _plan(pages.link_count_from_pages(spark, f"{data_root}/sf0.1"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("hashpartitioning(link") == 1
    assert "partial_count" in plan
