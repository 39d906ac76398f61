"""Published tables: read by name from another session, replaced whole, old versions removed."""

import pytest

from starmart.config import new_run_dir
from starmart.plans import jobs, star
from starmart.schemas import RAW_SCHEMA
from starmart.sources import fs
from starmart.sources.catalog import Namespace
from tests.test_two_runs import ROWS


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_dictionary_describes_what_the_jobs_build(spark, request, folder):
    base = request.getfixturevalue(folder)
    described = [tuple(r) for r in jobs.publish_star_tables(spark, base, namespace="described").collect()]
    built = {
        "raw_listings": jobs.land_raw_batches(spark, base),
        "staging": jobs.stage_listings(spark, base),
        "dim_hotels": jobs.build_dim_hotels_job(spark, base),
        "dim_date": jobs.build_dim_date_job(spark, base),
        "fact_hotel_prices": jobs.build_fact_hotel_prices(spark, base),
    }
    want = []
    for name, df in built.items():
        rows = df.collect()
        kinds = [t.replace("bigint", "long") for _, t in df.dtypes]
        want += [(name, i + 1, c, kinds[i], len(rows), sum(r[i] is None for r in rows)) for i, c in enumerate(df.columns)]
    assert sorted(described) == sorted(want)
    later = spark.newSession()
    for name, df in built.items():
        assert later.table(f"described.{name}").exceptAll(df).isEmpty() and later.table(f"described.{name}").count() == df.count()
    assert sorted(tuple(r) for r in jobs.publish_star_tables(spark, base, namespace="described").collect()) == sorted(described)


def test_only_readable_versions_stay_and_early_readers_finish(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    folder = new_run_dir(spark, "versions")
    for n in range(1, 6):
        tables = Namespace(spark, "versions", folder)
        reader = tables.table("staging") if n > 1 else None
        star.publish_star(tables, raw.where(f"batch_id <= {n % 2 + 1}"))
        if reader is not None:
            assert reader.count() == (3 if n % 2 == 0 else 1)  # what was published when it began
        assert tables.rows["fact_hotel_prices"] == tables.table("fact_hotel_prices").count() == (3 if n % 2 else 1)
    assert len(fs.list_names(spark, folder)) == 2 * len(star.PUBLISHED)
    names = {r.tableName for r in spark.sql("SHOW TABLES IN versions").collect()}
    assert names == {f"{t}{v}" for t in star.PUBLISHED for v in ("", "_v4", "_v5")}


def test_a_stopped_publication_changes_nothing(spark):
    folder = new_run_dir(spark, "stopped")
    tables = Namespace(spark, "stopped", folder)
    tables.write("numbers", spark.range(3))
    tables.publish()
    Namespace(spark, "stopped", folder).write("numbers", spark.range(9))  # ends before it publishes
    assert tables.table("numbers").count() == 3
    again = Namespace(spark, "stopped", folder)
    again.write("scratch", spark.range(1))
    again.drop("scratch")
    again.write("numbers", spark.range(5))
    again.publish()
    assert again.table("numbers").count() == 5 and again.sweep(["numbers", "scratch"]) == []
    assert {r.tableName for r in spark.sql("SHOW TABLES IN stopped").collect()} == {"numbers", "numbers_v1", "numbers_v3"}


def test_folders_of_others_are_never_removed(spark):
    path = new_run_dir(spark, "foreign")
    spark.range(2).write.parquet(path)
    with pytest.raises(PermissionError):
        fs.remove_made(spark, path)
    with pytest.raises(FileExistsError):
        fs.make_dir(spark, path)
    spark.sql("CREATE NAMESPACE IF NOT EXISTS foreign_tables")
    spark.sql(f"CREATE TABLE IF NOT EXISTS foreign_tables.numbers_v1 (id bigint) USING parquet LOCATION '{path}'")
    tables = Namespace(spark, "foreign_tables", new_run_dir(spark, "own"))
    for n in (3, 4):
        tables.write("numbers", spark.range(n))
        tables.publish()
    assert tables.sweep(["numbers"]) == ["numbers_v1"] and spark.read.parquet(path).count() == 2


def test_no_bucket_outgrows_a_task():
    assert star.staging_buckets(9_000_000) == 0
    assert all(rows / star.staging_buckets(rows) < 1_200_000 for rows in (10_000_000, 25_000_000, 1_000_000_000))
