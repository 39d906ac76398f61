"""Copies of raw rows are found without holding every row, on rows made up for the test."""

from starmart.operators.quality import duplicate_raw_rows
from starmart.schemas import RAW_SCHEMA


def row(city, name, batch=1):
    return (city, name, *[None] * (len(RAW_SCHEMA) - 3), batch)


def test_only_rows_with_a_repeated_hash_are_compared_whole(spark):
    # A hash skips NULLs, so the first two rows share theirs and are no copies all the same.
    rows = [row("a", None), row(None, "a"), row("b", "c"), row("b", "c"), row("b", "c"), row("b", "c", 2), row(None, None, None), row(None, None, None)]
    found = duplicate_raw_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(*row("b", "c"), 3), (*row(None, None, None), 2)], key=str)
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
