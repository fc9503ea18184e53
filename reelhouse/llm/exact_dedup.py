"""Exact deduplication with a heavy-hitter split.

Texts are compared by the SHA-256 of their white-space-normalised form. A few texts (licence pages,
error pages) can make up a large part of a corpus; shuffling by digest would send each of them to
one task. A Misra-Gries summary finds every digest above a share of all rows, an exact count
verifies them, and their winners are broadcast, so rows of frequent texts are resolved where they
lie. All other digests are shuffled and ranked in small groups.

Only DataFrame functions run on this path, and only ids and digests are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.rows import ID, TEXT, TEXT_KEY, WHITE, keep_rows, stored, text_key
from reelhouse.sources.landing import read_table

#: Digests above this share of all rows are resolved by broadcast. The summary holds at most
#: 1 / SUPPORT digests, which bounds the broadcast at about 100 KB whatever the corpus size.
SUPPORT = 0.001


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: doc_id, keep_id (id of the row that stays), group_size, kept, text_sha256 and the row's
    text key. Texts are equal when identical after each run of ASCII white space became one space;
    a null text counts as empty. The smallest id stays; null ids come last. Rows repeated with the
    same id and text are all returned, and exactly one of them is kept. An empty table gives none.
    """
    normal = F.regexp_replace(F.coalesce(TEXT, F.lit("")), WHITE + "+", " ")
    rows = stored(
        docs.select(ID, text_key().alias(TEXT_KEY), F.sha2(normal, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("_row"))
    )
    order = F.struct(F.col(ID).isNull().alias("no_id"), F.col(ID).alias("id"), F.col("_row").alias("row"))

    summary = rows.stat.freqItems(["text_sha256"], support)
    frequent = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = (
        rows.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    split = rows.join(F.broadcast(winners), "text_sha256", "left")
    by_text = Window.partitionBy("text_sha256")
    rest = (
        split.filter(F.col("_first").isNull())
        .withColumn("_first", F.min(order).over(by_text))
        .withColumn("group_size", F.count(F.lit(1)).over(by_text))
    )
    return (
        split.filter(F.col("_first").isNotNull())
        .unionByName(rest)
        .select(ID, F.col("_first.id").alias("keep_id"), "group_size", (F.col("_first.row") == F.col("_row")).alias("kept"), "text_sha256", TEXT_KEY)
    )


def drop_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The documents without repeated texts: of equal texts the row with the smallest id, all columns."""
    return keep_rows(docs, exact_duplicates(docs, support).filter("kept"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each document of the corpus, with the digest of its normalised text."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop(TEXT_KEY)


#: The same result as a DuckDB statement (ids unique).
EXACT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
