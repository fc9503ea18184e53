r"""Line deduplication: drop lines that many documents share.

Each line is reduced to a 128-bit digest of its key (edges stripped, ASCII letters lower-cased). The
digests are range-partitioned by digest and document and sorted within each partition by document
and position, so a line found in a third of all documents spreads over many tasks. Each partition
is streamed once in that order: a document counts where its first occurrence of a line passes by, and
each line leaves one partial count per task. Decisions come back as a compressed bitmap per
document (64 line positions per word, words without a dropped line left out); texts are never
shuffled by line.

Only DataFrame functions run on this path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.rows import ID, TEXT, TEXT_KEY, keyed, match_rows, stored
from reelhouse.sources.landing import read_table

EDGES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCUMENTS = 10


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(EDGES)), UPPER, LOWER)


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Per document that loses lines: doc_id, text key and `keep`, an array of (word, bits) in order of word.

    Bit p % 64 of word p / 64 is set if line p stays; absent words keep all their lines. A line is
    dropped when its key has at least `min_chars` code points and at least `min_documents` documents
    hold it; with `keep_first`, its first line in the document with the smallest id stays.
    """
    key = line_key(F.col("_text"))
    lines = keyed(docs).select(ID, TEXT_KEY, F.posexplode(F.split(TEXT, "\n", -1)).alias("line", "_text"))
    lines = lines.filter(F.char_length(key) >= max(1, min_chars)).select(F.unhex(F.md5(key)).alias("digest"), ID, TEXT_KEY, "line")

    document = ["digest", ID, TEXT_KEY]
    ordered = lines.repartitionByRange(*document).sortWithinPartitions(*document, "line")
    # The window needs no other partitioning or order than this, so it streams over the sorted rows.
    occurrences = stored(ordered.withColumn("first", F.row_number().over(Window.partitionBy(*document).orderBy("line")) == 1))

    place = F.struct(F.col(ID).isNull(), ID, TEXT_KEY, "line")
    kept_place = [F.min(place).alias("kept_place")] if keep_first else []
    common = occurrences.filter("first").groupBy("digest").agg(F.count(F.lit(1)).alias("documents"), *kept_place).filter(F.col("documents") >= min_documents)
    # Written out, so that the join shuffles both sides and adaptive execution can split a very common line.
    dropped = occurrences.join(stored(common), "digest")
    if keep_first:
        dropped = dropped.filter(~place.eqNullSafe(F.col("kept_place")))
    words = dropped.groupBy(ID, TEXT_KEY, F.floor(F.col("line") / 64).cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line % 64)"))).alias("bits"))
    return words.groupBy(ID, TEXT_KEY).agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def all_words(keep: str) -> Column:
    """The bits of every word up to the last one given, so that a line's word is found by its number."""

    def with_gap(entry, i):
        before = F.when(i == 0, -1).otherwise(F.get(F.col(keep), i - 1)["word"])
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), entry["word"] - before - 1), F.array(entry["bits"]))

    return F.flatten(F.transform(keep, with_gap))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, kept text, n_lines before dropping and n_dropped for every document."""
    bitmaps = bitmaps.withColumn("keep", all_words("keep"))
    joined = match_rows(keyed(docs), bitmaps).select(ID, F.split(TEXT, "\n", -1).alias("lines"), "keep")

    def stays(_, p):
        bits = F.get(F.col("keep"), F.floor(p / 64).cast("int"))
        return bits.isNull() | (F.call_function("getbit", bits, (p % 64).cast("int")) == 1)

    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    return joined.select(ID, F.size("lines").cast("long").alias("n_lines"), kept.alias("kept")).select(
        ID, "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias(TEXT)
    )


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    r"""Every document without the lines that `min_documents` or more documents share.

    Columns: doc_id, n_lines, n_dropped, text. Lines end at \n; a null or empty text is one empty
    line. Each row is a document of its own, except that rows repeated with the same id and text
    count once and get the same result. Lines with an empty key are never dropped. An empty table
    gives none.
    """
    return apply_bitmaps(docs, keep_bitmaps(docs, min_documents, min_chars, keep_first))


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of each document without lines shared by ten or more."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(ID, "n_lines", "n_dropped", F.sha2(TEXT, 256).alias("kept_sha256"))


#: The same result as a DuckDB statement (ids unique).
COMMON_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""
