"""A folder of Parquet tables with batch-replaceable partitions and versioned snapshots.

Two kinds of table cover every load:

* **Partitioned tables** (raw, staging, fact, backups) hold one partition per batch. A batch is
  written with dynamic partition overwrite, so writing it again replaces it instead of doubling
  it, and a marker file records that it is complete and how many times it was written.
  Readers only see completed batches.
* **Versioned tables** (dimensions, upsert targets, stream state) are rewritten as a whole: each
  version is a new folder ``v=<n>``, and the newest one holding ``_SUCCESS`` is current. A table
  is never overwritten while it is being read, and a crash leaves the previous version intact.

``sweep`` removes what newer versions and takes have replaced, as far as this process wrote it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources import fs

_DONE = "_done"


class SchemaMismatch(ValueError):
    """A batch whose column names or types differ from the table's declared schema."""


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Refuse a batch unless its columns match the schema by name, order and type."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise SchemaMismatch(f"batch columns {got} differ from the declared {want}")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Committed versions and completed partitions seen so far, per table. The store assumes
        # a single writer, so after one listing these stay current as this object writes; they
        # spare object stores a listing per lookup.
        self._versions: dict[str, set[int]] = {}
        self._done: dict[str, dict[int, int]] = {}
        self._replaceable: dict[str, dict[int, list[str]]] = {}  # folders of each batch's takes, oldest first
        self.rows: dict[str, int] = {}  # rows written to each table so far, counted by the writes themselves

    def _write(self, table: str, df: DataFrame, path: str, part_cols: Sequence[str] = ()) -> None:
        counted = Observation()
        writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if part_cols:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*part_cols)
        writer.parquet(path)
        self.rows[table] = self.rows.get(table, 0) + counted.get["rows"]

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def ensure_table(self, table: str, schema: T.StructType) -> None:
        """Create the table's folder with an empty, schema-carrying file if the table is absent.

        The file sits in ``_schema`` (readers skip names starting with '_'), so an existing
        table is left exactly as it is and a new one documents its declared schema.
        """
        marker = f"{self.path(table)}/_schema"
        if not fs.exists(self.spark, marker):
            self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(marker)

    # ----------------------------------------------------------------- partitioned tables
    def _marker_dir(self, table: str) -> str:
        return f"{self.root}/{_DONE}/{table}"

    def takes(self, table: str) -> dict[int, int]:
        """Every completely written batch with its newest take: 1, or more where it was written again."""
        if table not in self._done:
            done: dict[int, int] = {}
            for name in fs.list_names(self.spark, self._marker_dir(table)):
                part, _, take = name.partition(".")
                done[int(part)] = max(int(take), done.get(int(part), 0))
            self._done[table] = done
        return dict(self._done[table])

    def done_parts(self, table: str) -> list[int]:
        """Partition values (batch ids) whose write completed."""
        return sorted(self.takes(table))

    def is_done(self, table: str, part: int) -> bool:
        return int(part) in self.takes(table)

    def mark_done(self, table: str, takes: Mapping[int, int]) -> None:
        """Record that these takes of these batches are complete."""
        self.takes(table)
        fs.touch(self.spark, *[f"{self._marker_dir(table)}/{int(part)}.{take}" for part, take in takes.items()])
        self._done[table].update({int(part): take for part, take in takes.items()})

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        part_cols: Sequence[str],
        done: Mapping[int, int] | None = None,
        done_from: str | None = None,
    ) -> None:
        """Replace the partitions present in ``df`` and mark the takes in ``done`` complete.

        Dynamic partition overwrite touches only the partitions the data holds, so a replayed
        batch replaces itself and every other batch stays as it was. With ``done_from`` (the
        first partition column) every partition folder present after the commit is marked
        complete instead: a folder only appears once its partition is committed, so no extra
        pass over the data is needed to learn which batches were written. Rows are gathered by
        the first partition column, so a batch becomes few files, and one too large for a task
        is split.
        """
        folders = {}
        if len(part_cols) == 2:  # batches and their takes: each take has a folder of its own
            folders = {part: f"{self.path(table)}/{part_cols[0]}={part}/{part_cols[1]}={take}" for part, take in (done or {}).items()}
        present = set(fs.list_names(self.spark, self.path(table))) if done else set()
        for part in done or {}:
            absent = f"{part_cols[0]}={part}" not in present
            for folder in [self._part_path(table, part_cols[0], part), *([folders[part]] if folders else [])]:
                fs.claim(self.spark, folder, absent)
        self._write(table, df.hint("rebalance", part_cols[0]), self.path(table), part_cols)
        for part, folder in folders.items():
            self._replaceable.setdefault(table, {}).setdefault(part, []).append(folder)
        marked = dict(done or {})
        if done_from is not None:
            prefix = f"{done_from}="
            for name in fs.list_names(self.spark, self.path(table)):
                if name.startswith(prefix) and name[len(prefix) :].lstrip("-").isdigit():
                    marked[int(name[len(prefix) :])] = 1
        self.mark_done(table, marked)

    def _part_path(self, table: str, part_col: str, part: int) -> str:
        return f"{self.path(table)}/{part_col}={part}"

    def drop_parts(self, table: str, part_col: str, parts: Iterable[int]) -> list[str]:
        """Remove the folders of these batches; those that another run wrote are named for their owner to remove."""
        present, made, left = set(fs.list_names(self.spark, self.path(table))), [], []
        for part in parts:
            folder = self._part_path(table, part_col, part)
            if fs.made_here(self.spark, folder):
                made.append(folder)
                self._replaceable.get(table, {}).pop(part, None)
            elif f"{part_col}={part}" in present:
                left.append(folder)
        fs.remove_made(self.spark, *made)
        return left

    def has_files(self, table: str) -> bool:
        return fs.exists(self.spark, self.path(table))

    def read_parts(self, table: str, schema: T.StructType, part_col: str = "batch_id") -> DataFrame:
        """Read the completed partitions of a table with its declared schema."""
        done = self.done_parts(table)
        if not done or not self.has_files(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.where(F.col(part_col).isin(done))

    # ------------------------------------------------------------------ versioned tables
    def versions(self, table: str) -> list[int]:
        """Committed versions (those whose folder holds ``_SUCCESS``), ascending."""
        if table not in self._versions:
            found = set()
            for name in fs.list_names(self.spark, self.path(table)):
                if name.startswith("v=") and fs.exists(self.spark, f"{self.path(table)}/{name}/_SUCCESS"):
                    found.add(int(name[2:]))
            self._versions[table] = found
        return sorted(self._versions[table])

    def latest_version(self, table: str, below: int | None = None) -> int | None:
        vs = [v for v in self.versions(table) if below is None or v < below]
        return vs[-1] if vs else None

    def _version_path(self, table: str, version: int) -> str:
        # Zero-padded so that folder names sort in version order; negative versions allowed.
        return f"{self.path(table)}/v={version:+021d}".replace("v=+", "v=")

    def write_version(self, table: str, df: DataFrame, version: int) -> None:
        self.versions(table)
        fs.claim(self.spark, self._version_path(table, version))
        self._write(table, df, self._version_path(table, version))
        self._versions[table].add(int(version))

    def read_version(self, table: str, schema: T.StructType, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._version_path(table, version))

    def sweep(self, table: str, keep: int = 2) -> None:
        """Remove all but the ``keep`` newest versions of ``table``, and of each batch all but its newest takes.

        What came just before the newest stays by default, so readers that began with it can finish.
        Folders that another run wrote are left alone.
        """
        for version in self.versions(table)[:-keep]:
            self.drop_version(table, version)
        takes = self._replaceable.get(table, {}).values()
        fs.remove_made(self.spark, *[folder for folders in takes for folder in folders[:-keep]])
        for folders in takes:
            del folders[:-keep]

    def drop_version(self, table: str, version: int) -> None:
        """Remove one version, for work tables and replaced versions, if this run wrote it."""
        path = self._version_path(table, version)
        if fs.made_here(self.spark, path):
            fs.remove_made(self.spark, path)
            self._versions[table].discard(version)

    def set_meta(self, table: str, version: int, key: str, value: int) -> None:
        """Record a small integer fact about a version (an empty marker file named key=value)."""
        fs.touch(self.spark, f"{self.root}/_meta/{table}/{version}/{key}={int(value)}")

    def get_meta(self, table: str, version: int | None, key: str) -> int | None:
        if version is None:
            return None
        for name in fs.list_names(self.spark, f"{self.root}/_meta/{table}/{version}"):
            if name.startswith(f"{key}="):
                return int(name.split("=", 1)[1])
        return None

    def read_latest(self, table: str, schema: T.StructType, below: int | None = None) -> DataFrame:
        return self.read_version(table, schema, self.latest_version(table, below))
