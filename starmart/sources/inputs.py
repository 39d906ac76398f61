"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import RAW_SCHEMA, RESULT_PAGES_SCHEMA, SEARCH_CITIES_SCHEMA

_SCHEMAS = {
    "raw_listings": RAW_SCHEMA,
    "result_pages": RESULT_PAGES_SCHEMA,
    "search_cities": SEARCH_CITIES_SCHEMA,
}


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema, never inferring one."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = _SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return spread(reader.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer splits than cores.

    A small input stored as one Parquet row group would otherwise be parsed and staged by a
    single task. Large inputs already scan as many splits and are left untouched, so they never
    pay an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
