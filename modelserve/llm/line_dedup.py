"""Removal of lines that many documents share.

The hashes of known lines are kept like a log-structured merge tree.  Documents
arrive in batches.  Each batch counts its own line hashes, drops those that are
already known to be common by a merge anti-join, and adds the rest as a sorted
run.  When a level holds ``fan_out`` runs they are merged into one run of the
next level.  Lines whose counts reach the limit are entered in the run of common lines.

Runs are tables bucketed and sorted by the hash, so that joins and merges read
them side by side and shuffle nothing again.

A line is compared by a 64-bit hash of its key: white space stripped at both
ends and A to Z lower-cased.  A line without a key is never removed.

Defined cases: a null or empty text is one empty line.  Rows that repeat count
as documents of their own.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelserve.llm.storage import new_folder, stored
from modelserve.llm.text import WHITE_SPACE, ascii_lower


class LineRuns:
    """Levelled runs of (line, documents), and one run of common lines."""

    def __init__(self, spark: SparkSession, min_documents: int, fan_out: int = 3) -> None:
        self.spark = spark
        self.min_documents = min_documents
        self.fan_out = fan_out
        self.levels: list[list[str]] = [[]]
        self.common: str | None = None

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (
            counts.write.format("parquet")
            .bucketBy(buckets, "line")
            .sortBy("line")
            .option("path", new_folder(self.spark, "line-run"))
            .saveAsTable(name)
        )
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        """The runs side by side, with the counts of equal lines added up."""

        def merge(left: DataFrame, right: DataFrame) -> DataFrame:
            both = left.join(right.withColumnRenamed("documents", "more"), "line", "full_outer")
            counts = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            return both.select("line", counts.alias("documents"))

        return functools.reduce(merge, map(self.spark.table, names))

    def add(self, lines: DataFrame) -> None:
        """Add a batch with one row for each different ``line`` of each document."""
        counts = lines.groupBy("line").agg(F.count("*").alias("documents"))
        if self.common:
            known = self.spark.table(self.common).select("line").hint("merge")
            counts = counts.join(known, "line", "left_anti")
        self.levels[0].append(self._write(counts))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_out:
                self._compact(level)

    def _compact(self, level: int) -> None:
        """Merge the runs of a level into the next one, and set common lines apart."""
        runs, self.levels[level] = self.levels[level], []
        merged = self._write(self._merged(runs))
        # Later runs leave common lines out, so their counts stop growing; being
        # in the run of common lines is what keeps them common.
        last, known = self.common, [merged, *([self.common] if self.common else [])]
        common = self._merged(known).where(F.col("documents") >= self.min_documents)
        self.common = self._write(common)
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(merged)
        self._forget(runs + ([last] if last else []))

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def close(self) -> DataFrame:
        """The hashes of all common lines, as a plain table; the runs are given up."""
        names = [name for runs in self.levels for name in runs]
        names += [self.common] if self.common else []
        common = self._merged(names).where(F.col("documents") >= self.min_documents).select("line")
        table = stored(common, "common-lines")
        self._forget(names)
        return table


def _line_hash(line: Column) -> Column:
    key = ascii_lower(F.trim(line, F.lit(WHITE_SPACE)))
    return F.when(key != "", F.xxhash64(key))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, batches: int = 4) -> DataFrame:
    """Each document's ``doc_id`` and lines, and which of them stay.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the rest of the
    text.  Only line hashes take part in counting; each text moves once at most,
    to meet the list of its own common lines.
    """
    texts = docs.select(
        F.col("doc_id"),
        # Texts that share a key share the list of common lines, which is harmless.
        F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("key"),
        F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"),
    )
    hashes = F.array_distinct(F.array_compact(F.transform("lines", _line_hash)))
    lines = stored(
        texts.select(
            "key",
            F.pmod(F.xxhash64("key"), F.lit(batches)).alias("batch"),
            F.explode(hashes).alias("line"),
        ),
        "line-hashes",
    )
    runs = LineRuns(docs.sparkSession, min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    found = (
        lines.join(runs.close(), "line", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("line").alias("common"))
    )
    kept = F.filter(
        "lines",
        lambda line: ~F.coalesce(
            F.array_contains(F.col("common"), _line_hash(line)), F.lit(False)
        ),
    )
    return (
        texts.join(found, "key", "left")
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.when(F.col("common").isNull(), F.col("lines")).otherwise(kept).alias("left"),
        )
        .select(
            "doc_id",
            "n_lines",
            (F.col("n_lines") - F.size("left")).alias("n_dropped"),
            F.array_join("left", "\n").alias("kept"),
        )
    )
