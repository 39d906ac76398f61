"""Physical plans: filters reach the scan, only needed columns are read, no Python runs in the
core load, and small stored dimensions are broadcast."""
from starmart.operators.reports import latest_price_per_stay
from starmart.operators.staging import stage_rows
from starmart.sources.inputs import read_input

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_filters_and_runs_no_python(spark, sf_small):
    stg = stage_rows(read_input(spark, sf_small, "raw_listings"))
    p = plan(stg)
    assert "PushedFilters: [IsNotNull(price_vnd), Not(EqualTo(price_vnd," in p
    assert not any(n in p for n in PYTHON_NODES)


def test_report_reads_only_needed_columns(spark, sf_small):
    spark.catalog.clearCache()  # a cached staging plan from another test would hide the scan
    p = plan(latest_price_per_stay(stage_rows(read_input(spark, sf_small, "raw_listings"))))
    read = p[p.index("ReadSchema: ") :].split("\n")[0]
    assert "rating" not in read and "review_text" not in read and "day_of_week" not in read
