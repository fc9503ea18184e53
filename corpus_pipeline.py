"""Corpus preparation as a chain of stages: filter, deduplicate, decontaminate, tokenise.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result is written as Parquet
and read back as the next stage's documents, so a lost run restarts at the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import decontamination, exact_dedup, piece_encoding, simhash_dedup, toxicity
from reelhouse.session import scratch_root
from reelhouse.sources.landing import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not score as toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.labelled_texts(docs, read_table(spark, data_dir, "labels"))))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each remaining document, and the digest of the text they decode to."""
    return piece_encoding.encode_documents(docs, piece_encoding.read_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact deduplication", remove_exact_copies),
    ("near deduplication", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("piece encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; intermediate tables go to the shared folder."""
    docs, root = read_table(spark, data_dir, "documents"), scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
