"""Substring deduplication: remove every word of a passage that also occurs elsewhere.

A passage repeats when some window of `window` consecutive words starts at two places of the corpus.
Comparing all windows would move each word `window` times. Instead, each window is filed under its
minimiser, the smallest hash among its short word runs. Neighbouring windows mostly share it, so they
travel to its bucket together as one packed string (a super-k-mer), and equal windows always meet.
There the windows are sorted as text and counted exactly.

Only minimisers that occur twice in the corpus can hold a repeated window, so they are counted first
and all other strings stay where they are. Buckets of very frequent minimisers are split by document;
each part then sends one copy of each of its windows to a second round, filed by the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.hashing import mix, word_hashes
from reelhouse.llm.rows import ID, TEXT, TEXT_KEY, keyed, match_rows, stored
from reelhouse.llm.source_mixing import word_count
from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

WINDOW = 35
#: Words in the runs from which a window's minimiser is taken.
RUN = 8
#: Windows that one bucket may hold before it is split.
BUCKET = 100_000
#: Windows in one packed string at most; only texts that repeat themselves reach it.
LONGEST = 64
WORDS = np.ones(256, bool)
WORDS[[9, 10, 11, 12, 13, 32]] = False
_BASE = np.uint64(0xA0761D6478BD642F)


def super_kmers(text: str, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: first window, windows, minimiser, and its occurrences (2 for more)."""
    words, run = word_hashes(text, WORDS), min(RUN, window)
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    grams = np.zeros(len(words) - run + 1, np.uint64)
    for i in range(run):
        grams = grams * _BASE + words[i : i + len(grams)]
    grams, span = mix(grams), window - run + 1
    least, width = grams, 1
    while width < span:  # minimum over ever wider ranges
        step = min(width, span - width)
        least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    sizes = np.diff(np.append(starts, len(least)))
    first = (np.lib.stride_tricks.sliding_window_view(grams, span)[starts] == least[starts, None]).argmax(axis=1)
    occurrences = np.where(sizes - 1 > first, 2, 1)  # a window beyond the first occurrence holds another
    parts = -(-sizes // LONGEST)
    offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST
    cut = np.minimum(np.repeat(sizes, parts) - offset, LONGEST)
    return np.repeat(starts, parts) + offset, cut, np.repeat(least[starts], parts).view(np.int64), np.repeat(occurrences, parts)


def _list_kmers(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [super_kmers(t.as_py(), window) for t in batch.column(1)]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        columns = [np.concatenate([f[i] for f in found]) for i in range(4)] if found else [rows] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(2).take(pa.array(rows)), *map(pa.array, columns)], [ID, TEXT_KEY, "start", "windows", "minimiser", "seen"])


def _pack(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Packed words of each live super-k-mer of a document."""
    for batch in batches:
        rows, strings, kmers = [], [], []
        for row, (text, live) in enumerate(zip(batch.column(1), batch.column(3))):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            for k in live.as_py():
                rows.append(row)
                kmers.append(k)
                strings.append(b" ".join(words[k["start"] : k["start"] + k["windows"] + window - 1]))
            if len(strings) > 50_000:
                yield _packed(batch, rows, strings, kmers)
                rows, strings, kmers = [], [], []
        yield _packed(batch, rows, strings, kmers)


def _packed(batch: pa.RecordBatch, rows: list[int], strings: list[bytes], kmers: list[dict]) -> pa.RecordBatch:
    rows = pa.array(rows, pa.int64())
    numbers = [pa.array([k[n] for k in kmers], pa.int64()) for n in ("minimiser", "part", "parts", "start")]
    return pa.RecordBatch.from_arrays([*numbers, pa.array(strings, pa.binary()), batch.column(0).take(rows), batch.column(2).take(rows)], PACKED)


PACKED = ["minimiser", "part", "parts", "start", "words", ID, TEXT_KEY]


def _count(batches: Iterator[pa.RecordBatch], window: int, copies: bool) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each bucket as word ranges; with `copies`, one copy of each window of split buckets instead."""

    def bucket(rows: list[tuple]) -> list[tuple]:
        windows = []
        for r, row in enumerate(rows):
            words, joined = row[4].split(b" "), row[4]
            begin = 0
            end = len(b" ".join(words[:window]))
            for k in range(len(words) - window + 1):
                windows.append((joined[begin:end], r, k))
                if k + window < len(words):
                    begin += len(words[k]) + 1
                    end += len(words[k + window]) + 1
        windows.sort()
        found, repeated = [], []
        for at, (text, r, k) in enumerate(windows):
            as_before = at > 0 and windows[at - 1][0] == text
            if as_before or (at + 1 < len(windows) and windows[at + 1][0] == text):
                repeated.append((r, k))
            if copies and not as_before:
                found.append((rows[r][5], rows[r][6], rows[r][3] + k, 0, text))
        if copies:
            return found
        repeated.sort()
        for (r, _), run in groupby(enumerate(repeated), key=lambda x: (x[1][0], x[1][1] - x[0])):
            run = [k for _, (_, k) in run]
            found.append((rows[r][5], rows[r][6], rows[r][3] + run[0], rows[r][3] + run[-1] + window, None))
        return found

    def table(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], [ID, TEXT_KEY, "first", "last", "words"])

    split = pc.field("parts") > 1
    rows = (row for batch in batches for batch in [batch.filter(split) if copies else batch] for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: list[tuple] = []
    for _, same in groupby(rows, key=lambda r: r[:2]):
        same = list(same)
        if len(same) > 1 or copies or same[0][4].count(b" ") >= window:
            found += bucket(same)
        if len(found) > 20_000:
            yield table(found)
            found = []
    yield table(found)


def repeated_ranges(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text key, first, last): word ranges, end exclusive, covered by windows that also start elsewhere.

    `rows` are keyed documents without repeated rows. A caller that joins the ranges back to them shares their shuffle.
    """
    kmers = rows.mapInArrow(lambda b: _list_kmers(b, window), f"{ID} long, {TEXT_KEY} long, start long, windows long, minimiser long, seen long")
    shared = (
        kmers.groupBy("minimiser")
        .agg(F.sum("seen").alias("seen"), F.ceil(F.sum("windows") / BUCKET).alias("parts"))
        .filter(F.col("seen") > 1)
        .drop("seen")
    )
    part = F.pmod(F.xxhash64(ID, TEXT_KEY, "start"), F.col("parts"))
    # Written out, so that the join shuffles both sides and adaptive execution can split a frequent minimiser.
    live = kmers.join(stored(shared), "minimiser").groupBy(ID, TEXT_KEY).agg(F.collect_list(F.struct("start", "windows", "minimiser", part.alias("part"), "parts")).alias("live"))
    schema = f"minimiser long, part long, parts long, start long, words binary, {ID} long, {TEXT_KEY} long"
    packed = match_rows(rows, live, "inner").select(ID, TEXT, TEXT_KEY, "live").mapInArrow(lambda b: _pack(b, window), schema)

    def counted(strings: DataFrame, copies: bool = False) -> DataFrame:
        sent = strings.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
        return sent.mapInArrow(lambda b: _count(b, window, copies), f"{ID} long, {TEXT_KEY} long, first long, last long, words binary")

    copies = counted(packed, copies=True).select(
        F.xxhash64("words").alias("minimiser"), F.lit(0).cast("long").alias("part"), F.lit(1).cast("long").alias("parts"), F.col("first").alias("start"), "words", ID, TEXT_KEY
    )
    return counted(packed).unionByName(counted(copies)).select(ID, TEXT_KEY, "first", "last")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of repeated passages: doc_id, n_words, n_removed, text.

    Words are separated by ASCII white space and compared as they are; what is left is joined by one
    space. All copies of a passage go, within one document too, and windows are judged on the input.
    A null text has no words. A row repeated with its text repeats itself, so both lose their windows.
    Texts shorter than a window are returned whole; an empty table gives none.
    """
    rows = keyed(docs)
    again = stored(rows.groupBy(ID, TEXT_KEY).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"))
    if again.isEmpty():
        found = repeated_ranges(rows, window)
    else:
        # Rows repeated with their text lose all of it, and stand once for the windows that others share with them.
        copies = match_rows(rows, again, "left_semi").dropDuplicates([ID, TEXT_KEY])
        whole = copies.filter(word_count() >= window).select(ID, TEXT_KEY, F.lit(0).cast("long").alias("first"), F.lit(1 << 62).alias("last"))
        found = repeated_ranges(match_rows(rows, again, "left_anti").unionByName(copies), window).unionByName(whole)
    ranges = found.groupBy(ID, TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    @F.arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        total, gone, kept = [], [], []
        for text, spans in zip(texts, removed):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            stays = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                stays[span["first"] : span["last"]] = False
            total.append(len(words))
            gone.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words if stays.all() else [w for w, s in zip(words, stays) if s]))
        columns = [pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])

    return match_rows(rows, ranges).select(ID, cut(TEXT, "ranges").alias("cut")).select(ID, "cut.*")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of each document without repeated passages."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(ID, "n_words", "n_removed", F.sha2(TEXT, 256).alias("kept_sha256"))


ship_with_tasks(__name__)
