"""Phrase collocations: word sequences that occur together far more often than their parts would by chance.

Phrases are counted in a HAT-trie per task: a shallow trie over word ids whose leaves are hash
containers; a container that grows too large bursts into a node of its own. When a task's trie is full,
its largest subtrees leave as sorted runs. Each position of a text adds one window, its longest
possible phrase; shorter phrases are prefixes of windows and are counted when the runs merge. The runs
are range-partitioned by prefix, so that even a phrase opening that a third of all windows share spreads
over many tasks; only the prefixes on a partition's two borders need to be added up afterwards.

A phrase cannot be more frequent than its words, pairs and triples of words. Hashes of these are therefore
counted first, and windows end where a rare one begins. Tasks know the frequent ones by bit filters of
fixed size: a filter may let a rare one pass, which costs work but changes no count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.hashing import mix
from reelhouse.llm.rows import TEXT, stored
from reelhouse.session import scratch_root, ship_with_tasks
from reelhouse.sources.landing import read_table

LANG = "lang"
NO_LANG = "und"
LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: Bits of a filter of frequent words, pairs or triples; with 2^26 bits it has 8 MB whatever the corpus size.
FILTER_BITS = 1 << 26
#: Bytes of text that a task looks at together.
BLOCK = 4 << 20
#: Entries of a hash container before it bursts, and of a task's trie (or its vocabulary) before subtrees leave.
BURST = 4096
TRIE_LIMIT = 500_000

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z, ends pieces at . , ; : ! ? and line breaks, and makes tabs spaces.
_PLAIN = bytes.maketrans(_UPPER + b".,;:!?\n\x0b\x0c\r\t", _LOWER + b"\n" * 10 + b" ")
_COUNTS = pa.schema([(LANG, pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])
_COUNTS_DDL = f"{LANG} string, phrase binary, n long"


def _batches(rows: Iterator[tuple[str, bytes, int]], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    columns = [], [], []
    for row in rows:
        for column, value in zip(columns, row):
            column.append(value)
        if len(columns[0]) == size:
            yield pa.record_batch(list(columns), schema=_COUNTS)
            columns = [], [], []
    yield pa.record_batch(list(columns), schema=_COUNTS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts in plain form, joined by line breaks into blocks of one language."""
    held, sizes = defaultdict(list), Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held[lang].append(text.as_py())
            sizes[lang] += len(held[lang][-1])
            if sizes[lang] > BLOCK:
                yield lang, b"\n".join(held.pop(lang)).translate(_PLAIN)
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, b"\n".join(texts).translate(_PLAIN)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): the occurrences of each word per language."""

    def count(batches):
        def rows():
            counts = defaultdict(Counter)
            for lang, text in _blocks(batches):
                counts[lang].update(text.split())
                if len(counts[lang]) > TRIE_LIMIT:
                    yield from ((lang, w, n) for w, n in counts.pop(lang).items())
            for lang, words in counts.items():
                yield from ((lang, w, n) for w, n in words.items())

        return _batches(rows())

    return docs.mapInArrow(count, _COUNTS_DDL).groupBy(LANG, "phrase").agg(F.sum("n").alias("n"))


def hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit array with the `hash` of every row set; its size does not depend on the table."""
    cells = hashes.groupBy(F.floor(F.pmod("hash", F.lit(bits)) / 64).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(hash, 64) as int))")).alias("bits"))
    found = cells.toPandas()
    table = np.zeros(bits // 64, np.uint64)
    table[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes % np.uint64(64 * len(table))
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


class _Vocabulary(dict):
    """Word ids from 1, given out as words are met; 0 for words that the filter does not know.

    The empty bytes between two spaces are no word and have the id -1.
    """

    def __init__(self, table: np.ndarray):
        super().__init__({b"": -1, b"\n": 0})
        self.table = table
        self.words, self.hashes = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word, 42)
        slot = found % (64 * len(self.table))
        known = (int(self.table[slot // 64]) >> (slot % 64)) & 1
        if known:
            self.words.append(word)
            self.hashes.append(found)
        self[word] = word_id = len(self.words) - 1 if known else 0
        return word_id


class _Grams:
    """Word ids of a block and, for each number of words up to that of the filters, where such a phrase may be frequent."""

    def __init__(self, lang: str, text: bytes, ids: _Vocabulary, filters: list[np.ndarray]):
        tokens = text.replace(b"\n", b" \n ").split(b" ")
        known = np.fromiter(map(ids.__getitem__, tokens), np.int32, len(tokens))
        self.ids = np.append(known[known >= 0], np.int32(0))
        self.words = np.array(ids.hashes, np.uint64)[self.ids]
        self.hashes = mix(self.words + np.uint64(xxhash.xxh64_intdigest(lang)))
        self.open = [self.ids > 0]
        for table in filters[1:]:
            self.lengthen()
            self.open[-1] &= _in_filter(table, self.hashes)

    def lengthen(self) -> None:
        """Go on to phrases of one more word: both their shorter parts must be possible."""
        self.hashes = mix(self.hashes + mix(np.roll(self.words, -len(self.open))))
        self.open.append(self.open[-1] & np.roll(self.open[-1], -1))

    def windows(self, longest: int) -> Iterator[bytes]:
        """The longest phrase that may be frequent at each position that starts one of two words or more."""
        starts = np.flatnonzero(self.open[1])
        places = np.minimum(starts[:, None] + np.arange(longest), len(self.ids) - 1)  # the last id is 0
        known = len(self.open)
        may = np.stack([self.open[min(size, known) - 1][places[:, max(0, size - known)]] for size in range(1, longest + 1)], axis=1)
        packed = (self.ids[places] * np.logical_and.accumulate(may, axis=1)).tobytes()
        width = _ID * longest
        return (packed[i : i + width] for i in range(0, len(packed), width))


def frequent_hashes(texts: DataFrame, filters: list[np.ndarray], min_count: int) -> DataFrame:
    """Hashes of phrases with one word more than the last filter knows that occur `min_count` times or more."""
    known = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches):
        ids = _Vocabulary(known.value[0])
        for lang, text in _blocks(batches):
            grams = _Grams(lang, text, ids, known.value)
            grams.lengthen()
            hashes, counts = np.unique(grams.hashes[grams.open[-1]].view(np.int64), return_counts=True)
            yield pa.record_batch([hashes, counts.astype(np.int32)], ["hash", "n"])
            if len(ids) > 2 * TRIE_LIMIT:
                ids = _Vocabulary(known.value[0])

    return texts.mapInArrow(count, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class _Node(dict):
    """Inner node of the trie: for each word id a node or a hash container (a plain dict of window rests and counts)."""


_ID = 4  # bytes of a word id in a window


class PhraseTrie:
    """Counts of windows, each a byte string of word ids of one length, filled up with zeros."""

    def __init__(self, burst: int = BURST):
        self.root, self.entries, self.burst = _Node(), 0, burst

    def add(self, window: bytes) -> None:
        node, word, rest = self.root, window[:_ID], window[_ID:]
        while type(child := node.get(word)) is _Node:
            node, word, rest = child, rest[:_ID], rest[_ID:]
        if child is None:
            child = node[word] = {}
        if rest in child:
            child[rest] += 1
            return
        child[rest] = 1
        self.entries += 1
        if len(child) > self.burst:
            node[word] = split = _Node()
            for entry, n in child.items():
                split.setdefault(entry[:_ID], {})[entry[_ID:]] = n

    def take(self, first: bytes) -> Iterator[tuple[bytes, int]]:
        """Remove the subtree of a first word and return its windows with their counts."""
        todo = [(first, self.root.pop(first))]
        while todo:
            path, child = todo.pop()
            if type(child) is _Node:
                todo.extend((path + word, below) for word, below in child.items())
            else:
                self.entries -= len(child)
                yield from ((path + rest, n) for rest, n in child.items())

    def largest(self) -> list[bytes]:
        """First words of the larger half of the subtrees; a burst one counts as large."""
        return sorted(self.root, key=lambda first: -self.burst if type(self.root[first]) is _Node else -len(self.root[first]))[: 1 + len(self.root) // 2]


def _sorted_run(lang: str, windows: list[tuple[bytes, int]], words: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The windows in words, each followed by a space, in the order of their bytes."""
    if not windows:
        return
    ids = np.frombuffer(b"".join(w for w, _ in windows), np.int32).reshape(len(windows), -1)
    spaced = pa.array([b"", *(w + b" " for w in words[1:])], pa.binary())
    phrases = pc.binary_join_element_wise(*(spaced.take(pa.array(column)) for column in ids.T), b"")
    run = pa.table([pa.repeat(pa.scalar(lang), len(windows)), phrases, pa.array([n for _, n in windows], pa.int64())], schema=_COUNTS)
    yield from run.sort_by("phrase").to_batches(max_chunksize=50_000)


def phrase_runs(texts: DataFrame, filters: list[np.ndarray], longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, n): windows of two or more words, each word followed by a space, as sorted runs per task."""
    known = texts.sparkSession.sparkContext.broadcast(filters)

    def run(lang, trie, words, firsts):
        return _sorted_run(lang, [entry for first in firsts for entry in trie.take(first)], words)

    def count(batches):
        ids, tries = _Vocabulary(known.value[0]), defaultdict(PhraseTrie)
        for lang, text in _blocks(batches):
            trie = tries[lang]
            for window in _Grams(lang, text, ids, known.value).windows(longest):
                trie.add(window)
            if trie.entries > TRIE_LIMIT:
                yield from run(lang, trie, ids.words, trie.largest())
            if len(ids) > 2 * TRIE_LIMIT:
                for name, full in tries.items():
                    yield from run(name, full, ids.words, [*full.root])
                ids = _Vocabulary(known.value[0])
        for name, full in tries.items():
            yield from run(name, full, ids.words, [*full.root])

    return texts.mapInArrow(count, _COUNTS_DDL)


def merged_prefixes(rows: Iterator[tuple[str, bytes, int]], min_count: int) -> Iterator[tuple[str, bytes, int]]:
    """Counts of every window prefix of two or more words, from rows sorted by language and window.

    Prefixes below `min_count` are left out, but for those of the first and the last row: their other
    occurrences may lie in the neighbouring partitions.
    """
    path, counts, border = [], [], None

    def close(depth, last=False):
        nonlocal border
        while len(path) > depth:
            n = counts.pop()
            if len(path) > 2 and (n >= min_count or last or len(path) <= border):
                yield path[0], b" ".join(path[1:]), n
            path.pop()
            if counts:
                counts[-1] += n
        border = min(border, depth)

    def add(lang, phrase, n):
        nonlocal border
        words = [lang, *phrase.split(b" ")[:-1]]
        same = 0
        for old, new in zip(path, words):
            if old != new:
                break
            same += 1
        if border is None:
            border = len(words)
        else:
            yield from close(same)
        path.extend(words[same:])
        counts.extend([0] * (len(words) - same))
        counts[-1] += n

    # Most pairs of words are rare. Rows are held back until those of their pair reach the least count.
    pair, held, total = (None, b""), [], 0
    for row in rows:
        if row[0] != pair[0] or not row[1].startswith(pair[1]):
            held, total = [], 0 if border is not None else min_count
            pair = row[0], row[1][: row[1].index(b" ", row[1].index(b" ") + 1) + 1]
        total += row[2]
        held.append(row)
        if total >= min_count:
            for known in held:
                yield from add(*known)
            held = []
    for known in held:
        yield from add(*known)
    if path:
        yield from close(0, last=True)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (lang, phrase, n) of one to `longest` words, and all words of each language (lang, total).

    `docs` has a text and a language per row. Phrases are contiguous words of one piece; overlapping occurrences count.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(LANG, F.lit(NO_LANG)).alias(LANG), F.coalesce(TEXT, F.lit("")).cast("binary").alias(TEXT))
    words = stored(word_counts(texts))
    frequent = words.filter(F.col("n") >= min_count)
    filters = [hash_filter(frequent.select(F.xxhash64("phrase").alias("hash")))]
    for _ in range(2, min(longest, 4)):
        filters.append(hash_filter(frequent_hashes(texts, filters, min_count)))

    # Written compressed, since the range partitioning reads the runs twice.
    path = scratch_root(spark, "phrase-runs")
    phrase_runs(texts, filters, longest).write.parquet(path)

    def merge(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        return _batches(merged_prefixes(rows, min_count))

    merged = spark.read.schema(_COUNTS_DDL).parquet(path).repartitionByRange(LANG, "phrase").sortWithinPartitions(LANG, "phrase").mapInArrow(merge, _COUNTS_DDL)
    phrases = merged.groupBy(LANG, "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    return stored(frequent.union(phrases).select(LANG, F.col("phrase").cast("string").alias("phrase"), "n")), words.groupBy(LANG).agg(F.sum("n").alias("total"))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, covered_percent: int = 100, top: int = TOP) -> DataFrame:
    """The `top` phrases of two or more words of each language, by how much they exceed chance.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (all words) and score,
    floor(1000 * a * n / (l * r)) at the cut that gives the least. Phrases inside a longer one that has at least
    `covered_percent` % of their occurrences are left out. A null language is `und`, a null text is
    empty. An empty table, or one without frequent phrases, gives none.
    """
    counts, totals = phrase_counts(docs, min_count, longest)
    words = F.split("phrase", " ")
    candidates = counts.withColumn("_words", words).filter(F.size("_words") > 1).withColumnRenamed("n", "a")

    def count_of(part, name):
        return counts.select(LANG, F.col("phrase").alias(part), F.col("n").alias(name))

    size = F.size("_words")
    cuts = candidates.select(LANG, "phrase", "a", "_words", F.explode(F.sequence(F.lit(1), size - 1)).alias("_k"))
    cuts = cuts.select(LANG, "phrase", "a", "_k", _part(F.col("_words"), 1, F.col("_k")).alias("_first"), _part(F.col("_words"), F.col("_k") + 1, size).alias("_rest"))
    parts = cuts.join(count_of("_first", "l"), [LANG, "_first"]).join(count_of("_rest", "r"), [LANG, "_rest"]).join(totals, LANG)
    # Decimals of 38 digits hold these products exactly for up to 10^17 words.
    score = F.expr("(1000 * cast(a as decimal(17,0)) * cast(total as decimal(17,0))) div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")
    lowest = parts.groupBy(LANG, "phrase").agg(F.min(F.struct(score.alias("score"), "_k", "a", "l", "r", F.col("total").alias("n"))).alias("_cut"))

    # A phrase inside a longer one is also inside one that is longer by a word, which is at least as frequent.
    inner = F.array(_part(F.col("_words"), 1, size - 1), _part(F.col("_words"), 2, size - 1))
    covers = candidates.filter(size > 2).select(LANG, F.explode(inner).alias("phrase"), "a").groupBy(LANG, "phrase").agg(F.max("a").alias("_cover"))
    open_phrases = lowest.join(covers, [LANG, "phrase"], "left").filter(F.coalesce(100 * F.col("_cover") < covered_percent * F.col("_cut.a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy(LANG).orderBy(F.desc("_cut.score"), F.desc("_cut.a"), "phrase"))
    ranked = open_phrases.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select(LANG, F.col("rank").cast("long"), "phrase", *[F.col(f"_cut.{c}").alias(c) for c in ("a", "l", "r", "n", "score")])


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents"))


ship_with_tasks(__name__)
