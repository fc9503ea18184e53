"""Mixing sources: repeat or thin the documents of each source until its words meet a target.

Every document of a source is expected in the mix the same number of times: the source's target over
its size. Systematic sampling turns this fraction into whole copies. The expected copies are summed
up along the source, one random offset is added, and a document is taken once for each whole number
that its stretch of the sum crosses. Documents are lined up by size, so long and short ones are taken
in proportion and a source misses its target by no more than about its longest document.

A source may hold most of a corpus, so its sum is taken in two steps: over the row ranges that a
range partitioning by source and size gives, and within each range. Sums are exact decimals, the
offset and the order come from hashes, and so every run gives the same mix.

Only DataFrame functions run on this path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.rows import ID, TEXT, stored
from reelhouse.sources.landing import read_table

SOURCE = "source"
SEED = 20
_COPIES = "decimal(28,12)"


def word_count(text: str = TEXT) -> Column:
    """Runs of characters that are not ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _row_key() -> Column:
    return F.xxhash64(F.coalesce(TEXT, F.lit("")), SOURCE, F.col(SOURCE).isNull())


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, number of words (`size`) and a hash of text and source, written out once."""
    return stored(docs.select(ID, SOURCE, word_count().alias("size"), _row_key().alias("_row_key")))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """`source_size`, the words of each source; a null source is one of its own."""
    return sizes.groupBy(SOURCE).agg(F.sum("size").alias("source_size"))


def source_targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """Adds `target` to rows of (source, source_size, weight): the words that the mix wants of it.

    The targets add up to `share` times all words and are in proportion to the weights, but none is above
    `max_copies` times its source's size; what is cut off there is shared among the others by weight.
    One row per source is sorted here, documents are not.
    """
    cap = F.col("source_size") * float(max_copies)
    by_need = Window.orderBy(cap / F.col("weight"), F.col(SOURCE).asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    # The sources with the least room per weight fill up first; the rest share what these leave.
    left = total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weights = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(cap / F.col("weight") > left / weights, left / weights)
    first_open = F.first("_level", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", first_open)
        .withColumn("target", F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)))
        .drop("_level")
    )


def sampled_copies(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document, by systematic sampling within its source.

    `sizes` comes from `measured`, `targets` has source, source_size and target. Columns: doc_id, source,
    size, source_size, target, copies and the row's key. A source without words gives no copies.
    Repeated rows are rows of their own. An empty table gives none.
    """
    order = F.xxhash64(ID, "_row_key", F.lit(seed))
    lined_up = stored(
        sizes.withColumn("_order", order)
        .repartitionByRange(F.col(SOURCE).asc_nulls_last(), "size", "_order")
        .withColumn("_range", F.spark_partition_id())
    )
    rate = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0)).cast(_COPIES)
    offset = (F.pmod(F.xxhash64(SOURCE, F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)).cast(_COPIES)

    ranges = lined_up.groupBy(SOURCE, "_range").agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(SOURCE, "_source")
    rates = targets.select(SOURCE, "source_size", "target", rate.alias("_rate"), offset.alias("_offset"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .join(rates, F.col("_source").eqNullSafe(F.col(SOURCE)))
        .select("_source", F.col("_range").alias("_start_range"), "source_size", "target", "_rate", (F.col("_offset") + F.col("_before") * F.col("_rate")).alias("_start"))
    )
    within = Window.partitionBy(SOURCE, "_range").orderBy("size", "_order", ID)
    placed = lined_up.withColumn("_place", F.row_number().over(within)).join(
        starts, (F.col("_range") == F.col("_start_range")) & F.col(SOURCE).eqNullSafe(F.col("_source"))
    )
    end = F.col("_start") + F.col("_place") * F.col("_rate")
    return placed.select(ID, SOURCE, "size", "source_size", "target", (F.floor(end) - F.floor(end - F.col("_rate"))).cast("long").alias("copies"), "_row_key")


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: float = 2.0, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks for, all columns.

    `weights` has a source and a weight above 0 per row; sources that it leaves out are not in the mix.
    """
    sizes = measured(docs)
    named = weights.select(F.col(SOURCE).alias("_source"), "weight")
    sources = source_sizes(sizes).join(named, F.col(SOURCE).eqNullSafe(F.col("_source"))).drop("_source")
    taken = sampled_copies(sizes, source_targets(sources, share, max_copies), seed)
    identity = {"_no_id": F.col(ID).isNull(), "_known_id": F.coalesce(ID, F.lit(0))}
    # Rows repeated in full count as one document with all their copies; the join and their removal share a shuffle.
    copies = taken.withColumns(identity).groupBy(*identity, "_row_key").agg(F.sum("copies").alias("_copies")).filter("_copies > 0")
    marked = docs.withColumns(identity | {"_row_key": _row_key()}).dropDuplicates([*identity, "_row_key"])
    return marked.join(copies, [*identity, "_row_key"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, weights 3, 1 and 2 in turn by source."""
    sizes = measured(read_table(spark, data_dir, "documents"))
    turn = F.row_number().over(Window.orderBy(F.col(SOURCE).asc_nulls_last())) % 3
    sources = source_sizes(sizes).withColumn("weight", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), turn + 1))
    mix = sampled_copies(sizes, source_targets(sources, share=1.5, max_copies=2.0))
    return mix.select(ID, "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
