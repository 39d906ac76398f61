"""Tables under lasting names in Spark's catalog, replaced as a whole while others read them.

Every version of a table is a catalog table of its own, ``<name>_v<number>``, whose files lie in a folder
of their own. What users read is a view ``<name>`` over the newest one. New versions are written first and
the views switched afterwards, so a reader never meets a half-written table, nor tables that don't belong
together longer than the switch takes. With a metastore the names outlast the application.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.sources import fs

_READS, _REPLACED = "starmart.reads", "starmart.replaced"


class Namespace:
    """The tables of one namespace. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark, self.name, self.folder = spark, name, folder.rstrip("/")
        self.rows: dict[str, int] = {}  # rows of each table written here, counted while it was written
        self._written: dict[str, str] = {}
        self._columns: dict[str, Sequence[str]] = {}
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")

    def _full(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def _versions(self, table: str) -> dict[str, int]:
        found = self.spark.sql(f"SHOW TABLES IN `{self.name}`").select("tableName").collect()
        numbers = {r[0]: r[0].removeprefix(f"{table}_v") for r in found}
        return {t: int(n) for t, n in numbers.items() if n != t and n.isdigit()}

    def _read_by(self, table: str) -> dict[str, str]:
        """What the view says about itself: the version it reads and the one it replaced."""
        if not self.spark.catalog.tableExists(self._full(table)):
            return {}
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._full(table)}").collect()}

    def write(self, table: str, df: DataFrame, columns: Sequence[str] | None = None, buckets: tuple[int, Sequence[str]] | None = None) -> DataFrame:
        """Write a new version of ``table`` and read it back; readers of the name see it after ``publish``.

        ``columns`` are those that the published view will show (default: all). ``buckets`` gives a number
        and the columns whose hash deals and sorts the rows; tables bucketed alike join without a shuffle.
        """
        version = f"{table}_v{max(self._versions(table).values(), default=0) + 1}"
        path = f"{self.folder}/{version}-{uuid.uuid4().hex[:8]}"
        fs.make_dir(self.spark, path)
        counted = Observation()
        writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.option("path", path).mode("append")
        if buckets:
            writer = writer.bucketBy(buckets[0], *buckets[1]).sortBy(*buckets[1])
        writer.saveAsTable(self._full(version))
        self.rows[table] = counted.get["rows"]
        self._written[table], self._columns[table] = version, columns or df.columns
        return self.spark.table(self._full(version))

    def publish(self) -> None:
        """Show all versions written since the last call under their names."""
        for table, version in self._written.items():
            if version in self._versions(table):
                old = self._read_by(table).get(_READS, "")
                shown = ", ".join(f"`{c}`" for c in self._columns[table])
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self._full(table)} TBLPROPERTIES ('{_READS}' = '{version}', '{_REPLACED}' = '{old}') "
                    f"AS SELECT {shown} FROM {self._full(version)}"
                )
        self._written = {}

    def drop(self, table: str) -> None:
        """Drop a work table: the version written last, which was never published."""
        self._remove(self._written.pop(table))

    def _remove(self, version: str) -> bool:
        """Drop a version and its files, unless another application wrote them."""
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._full(version)}").where("col_name = 'Location'").first()
        if not fs.made_here(self.spark, detail["data_type"]):
            return False
        self.spark.sql(f"DROP TABLE {self._full(version)}")
        fs.remove_made(self.spark, detail["data_type"])
        return True

    def sweep(self, tables: Sequence[str]) -> list[str]:
        """Remove versions of ``tables`` that nothing reads any more, and name those left for their owner to remove.

        The version that the present one replaced stays until the next publication, so whoever began to
        read before the switch can finish. Files of other applications are never touched: the versions
        returned were written by them.
        """
        left = []
        for table in tables:
            names = self._read_by(table)
            kept = {names.get(_READS), names.get(_REPLACED), self._written.get(table)}
            left += [v for v in self._versions(table) if v not in kept and not self._remove(v)]
        return sorted(left)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._full(name))


_TYPE_NAMES = {"bigint": "long", "int": "integer"}


def data_dictionary(tables: Namespace, names: Sequence[str]) -> DataFrame:
    """One row per table and column: position, name and type, the table's rows and those where it is NULL.

    Everything comes from the published tables, each of which is scanned once.
    """
    parts = []
    for name in names:
        df = tables.table(name)
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(F.col(f"`{c}`")) for c in df.columns]).alias("filled"))
        about = [(n + 1, f.name, _TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString())) for n, f in enumerate(df.schema)]
        listed = F.array(*[F.struct(F.lit(n).cast("long").alias("column_no"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type")) for n, c, t in about])
        rows = counts.select("rows", F.explode(F.arrays_zip(listed.alias("about"), "filled")).alias("c"))
        parts.append(
            rows.select(F.lit(name).alias("table_name"), "c.about.*", F.col("rows").alias("table_rows"), (F.col("rows") - F.col("c.filled")).alias("null_rows"))
        )
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
