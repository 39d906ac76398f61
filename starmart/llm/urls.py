"""URL lists: pages are allowed or blocked by the longest listed address that covers their URL.

A list holds hosts with path beginnings. Each URL gives one lookup key for every shape in the list
(host labels, path length). A blocked Bloom filter, one 64-bit word per block, lets possible hits
through; a hash join on the addresses themselves then removes the false ones. All of it is
DataFrame expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import small_side, stored

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4
DEFAULT = "allow"  # for URLs that no listed address covers

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _bits(key: str) -> Column:
    """The key's bits in its block's word: several from one hash, six bits of the hash each."""
    word = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        word = word.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {6 * i}) & 63 as int))"))
    return word


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 6 * BITS_PER_KEY), F.lit(blocks))


def covering_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``host``, ``path`` that a rule covers: the longest such ``rule`` and its ``verdict``.

    ``rules`` holds ``host``, ``path`` and ``verdict``. A rule covers its host and all subdomains,
    for paths that start with its own. Of rules of equal length the greatest text wins.
    """
    rules = stored(rules.select("host", "path", "verdict").withColumn("key", F.xxhash64("host", "path")))
    labels = F.size(F.split("host", r"\."))
    shapes = [tuple(r) for r in rules.select(labels, F.length("path")).distinct().collect()]
    if not shapes:
        return addresses.select("host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).where("false")
    blocks = max(1, rules.count() // KEYS_PER_BLOCK)
    listed = rules.select(_block("key", blocks).alias("block"), _bits("key").alias("bits"))
    bloom = stored(listed.groupBy("block").agg(F.bit_or("bits").alias("word")))
    tried = F.array(*[F.struct(F.substring_index("host", ".", -n).alias("host"), F.substring("path", 1, size).alias("path")) for n, size in shapes])
    keys = (
        addresses.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_distinct(tried)).alias("tried"))
        .withColumn("key", F.xxhash64("tried.host", "tried.path"))
        .withColumns({"block": _block("key", blocks), "bits": _bits("key")})
    )
    possible = keys.join(small_side(bloom), "block").where(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
    exact = small_side(rules).select(F.struct("host", "path").alias("tried"), F.concat("host", "path").alias("rule"), "verdict")
    best = F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")
    return possible.join(exact, "tried").groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``pages`` with ``_host``, ``_path``, ``_rule`` and ``_verdict`` of their ``url``.

    ``_rule`` is the address that decides, null if none covers the URL; ``_verdict`` is then the
    default. A null URL or one without ``://`` has an empty host and path and meets no rule.
    """
    placed = pages.withColumns({"_host": host_of("url"), "_path": path_of("url")})
    found = covering_rules(placed.select(F.col("_host").alias("host"), F.col("_path").alias("path")), rules)
    found = small_side(stored(found)).toDF("_host", "_path", "_rule", "_verdict")
    return placed.join(found, ["_host", "_path"], "left").withColumn("_verdict", F.coalesce("_verdict", F.lit(default)))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: host and path of its URL, the listed address that decides, and the verdict."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select(
        "page_id",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule").alias("rule"),
        F.col("_verdict").alias("verdict"),
    )
