"""Physical plans: relational jobs stay in the JVM and their scans read only what they need."""

import re

from marketmood.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_has_no_python_and_prunes_columns(spark, sf_dir):
    plan = _plan(inputs.study_panel(spark, sf_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "symbol:string,date:string,change_pct:string" in schemas
    assert all("price" not in s and "batch" not in s for s in schemas)
    assert "EqualTo(symbol,MRC40)" in plan
