"""Removal of repeated lines by levelled sorted runs of line hashes.

Documents are taken in batches of ascending id. Each batch finds the first
document of each of its line keys, merge-anti-joins these with the runs that
earlier batches wrote, and stores what is new as a run of its own. Runs are
bucketed and sorted by hash, so a join reads them in place. When a level holds
``FAN_OUT`` runs they are merged into one of the next level. In the end the runs
name the document that keeps each line; each holds a key once, so a line that
a third of all documents share is one row there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.context import shared_work_dir
from clinlake.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
#: Keys shorter than this many characters may repeat.
MIN_LENGTH = 10
BATCHES = 4
FAN_OUT = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Runs of (h1, h2, keeper): a line key's 128-bit hash and the first document that holds it."""

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.names: list[str] = []

    def _write(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        self.names.append(name)
        (rows.repartition(self.buckets, "h1", "h2").write.bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2")
         .option("path", shared_work_dir(self.spark, "line-run")).saveAsTable(name))
        return self.spark.table(name)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Stores the keys of a later batch that no run has yet; ``batch``: h1, h2, doc."""
        new = batch.groupBy("h1", "h2").agg(F.min("doc").alias("keeper"))
        for run in self.runs():
            new = new.join(run.select("h1", "h2"), ["h1", "h2"], "left_anti")
        self._place(self._write(new), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_OUT:
            merged, self.levels[level] = self.levels[level], []
            self._place(self._write(_united(merged)), level + 1)

    def keepers(self) -> DataFrame:
        return _united(self.runs())

    def unregister(self) -> None:
        """Takes the runs out of the catalog; their files stay, and tables read from them go on working."""
        while self.names:
            self.spark.sql(f"DROP TABLE {self.names.pop()}")


def _united(runs: list[DataFrame]) -> DataFrame:
    out = runs[0]
    for run in runs[1:]:
        out = out.unionByName(run)
    return out


def line_key(line: Column) -> Column:
    """The line without outer blanks, A-Z in lower case; lower() serves pure ASCII, where it does the same faster."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Lines to drop: doc, ``drops`` (line numbers from 0), for documents that lose lines.

    A key of ``MIN_LENGTH`` characters or more stays in the smallest id that
    holds it, with all its lines there. Rows with a null id keep all lines and
    count for no other row; rows that share an id count as one document.
    """
    spark = docs.sparkSession
    def hashed(line):
        key = line_key(line)
        return F.when(F.length(key) >= MIN_LENGTH, F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))

    lines = stored(
        docs.filter(F.col(id_column).isNotNull() & F.col(text).isNotNull())
        .select(F.col(id_column).alias("doc"), F.posexplode(F.transform(F.split(text, "\n"), hashed)).alias("line", "key"))
        .filter(F.col("key").isNotNull()).select("doc", "line", "key.h1", "key.h2"), "line-hashes")
    edges = [e for e in lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []]
    bounds = [None, *sorted(set(edges)), None]
    runs = LineRuns(spark)
    for low, high in zip(bounds, bounds[1:], strict=False):
        part = lines if low is None else lines.filter(F.col("doc") > low)
        runs.add(part if high is None else part.filter(F.col("doc") <= high))
    kept = runs.keepers().select(F.col("keeper").alias("doc"), "h1", "h2", F.lit(True).alias("kept"))
    runs.unregister()
    return (lines.join(kept, ["doc", "h1", "h2"], "left").filter(F.col("kept").isNull())
            .groupBy("doc").agg(F.collect_set("line").alias("drops")))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with lines dropped that an earlier document holds, plus n_lines (before) and n_dropped.

    A null text stays null and counts as one empty line. A column named n_chars
    is kept in step with the text. Input columns n_lines and n_dropped are
    replaced. An empty table stays empty.
    """
    drops = repeated_lines(docs, id_column, text).withColumnRenamed("doc", "_doc").withColumnRenamed("drops", "_drops")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_drops")
    # the outer lambda splits the text once, not once per line
    kept = F.transform(F.array(lines), lambda all_lines: F.transform(numbers, lambda i: all_lines[i]))[0]
    left = F.when(F.col("_drops").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    joined = docs.drop("n_lines", "n_dropped").join(drops, F.col(id_column) == F.col("_doc"), "left")
    out = joined.withColumns({"n_lines": F.size(lines).cast("long"),
                              "n_dropped": F.coalesce(F.size("_drops"), F.lit(0)).cast("long"), text: left})
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out.drop("_doc", "_drops")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines, how many of them repeat an earlier document's, and a digest of the text left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
