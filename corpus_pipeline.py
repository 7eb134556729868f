"""Prepares a document table for language-model training, stage by stage.

Each stage takes the documents that the one before left, and returns the same
columns; the last adds token ids. Stages are written to shared storage and read
back, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.llm.byte_pairs import encode, ranks_file
from clinlake.llm.decontamination import without_passages
from clinlake.llm.line_dedup import without_repeated_lines
from clinlake.llm.near_duplicates import without_near_duplicates
from clinlake.llm.storage import stored
from clinlake.llm.toxicity import held_out, score_texts

#: Executors that ran the stages before have less memory left for the encoder.
REMEMBERED = 40_000


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents scored below 0.5."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out())
    return score_texts(docs, labels).filter("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one holds."""
    return without_repeated_lines(docs).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are no near duplicate of one with a smaller id."""
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages of benchmark items."""
    return without_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def add_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return encode(docs, ranks_file(), remembered=REMEMBERED)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` after all stages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"stage-{name.replace(' ', '-')}")
    return docs
