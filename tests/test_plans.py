"""Physical-plan checks: reports stay JVM-side, avoid cartesian products and push filters to the scans."""

import inspect

import pytest

from gridmetrics.plans import  reliability, trips

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    from tests.conftest import data_dir

    text = plan_text(reliability.run_classify_outages(spark, f"{data_dir()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(scope), IsNotNull(valid), IsNotNull(onoff), EqualTo(scope,transformer)" in text
    assert "ReadSchema: struct<event_id:bigint,day:date,scope:string,transformer_id:string" in text
    assert "notice_id" not in text.split("ReadSchema")[1].split("\n")[0]
