"""CSV backups of raw batches, written the way the collector writes them, and read back.

One backup per batch: a folder ``batch_id=<id>`` of UTF-8 CSV text with a header line of the
nine raw column names, a byte-order mark at the start, and fields holding commas, quotes or
line breaks quoted with inner quotes doubled. Writing a batch again replaces its backup only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import RAW_COLUMNS, RAW_SCHEMA

BOM = "\ufeff"  # byte-order mark
_CSV_OPTIONS = {
    "header": "true",
    "quote": "\"",
    "escape": "\"",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_backups(raw: DataFrame, path: str) -> None:
    """Write one CSV backup per batch of ``raw`` under ``path``, replacing those batches' backups.

    A batch's rows are gathered first, so it becomes one file, or a few if it is large.

    Spark has no UTF-8-with-BOM charset; naming the first header column with a leading U+FEFF
    gives every file the same leading bytes.
    """
    cols = [F.col(RAW_COLUMNS[0]).alias(BOM + RAW_COLUMNS[0])] + [F.col(c) for c in RAW_COLUMNS[1:]]
    out = raw.select(*cols, "batch_id").hint("rebalance", "batch_id")
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
    for k, v in _CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_backups(spark: SparkSession, path: str) -> DataFrame:
    """Read every backup under ``path`` with the fixed raw text schema, no inference.

    Quoted line breaks are kept (multi-line records); the header, mark included, is skipped;
    NULL and empty text both come back as NULL; ``batch_id`` comes from each backup's folder.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS] + [RAW_SCHEMA["batch_id"]])
    reader = spark.read.schema(schema).option("multiLine", "true").option("enforceSchema", "true")
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS], "batch_id")
