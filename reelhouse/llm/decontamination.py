"""Benchmark decontamination by greedy string tiling.

A benchmark passage can leak into a document whole, with its sentences reordered, or with text
inserted between them. Greedy string tiling covers a passage with the longest word runs it shares
with the document, without overlaps, and so measures how much of it is there in any order.

Only documents that can hold a passage are tiled. Karp-Rabin hashes of every five-word run are looked
up among the benchmark's seeds: those runs of each passage without which too few of its words could be
covered. The commonest runs are left out first, so a phrase that many questions share finds none of
them. Passages shorter than a seed are looked up whole. In scripts without spaces each character is a
word. The benchmark travels to the documents in blocks of bounded size, one block per pass over them,
so any benchmark fits and documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.hashing import mix, word_hashes
from reelhouse.llm.rows import ID, TEXT, stored
from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

#: Words in a seed, and so in the shortest tile.
MIN_MATCH = 5
#: Share of a passage's words that must be covered for a document to count as contaminated.
MIN_COVERAGE = 0.8
#: Benchmark characters that travel to the tasks at a time.
BLOCK_CHARS = 20_000_000
#: Characters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
SPACELESS = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WIDE_PUNCTUATION = re.compile("[\u3000-\u3004\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_BASE = 0xA0761D6478BD642F
_UNDO = pow(_BASE, -1, 2**64)
HITS = "array<struct<item:bigint,coverage:double,tiles:int>>"


def words_of(text: str) -> np.ndarray:
    """Hashes of the lower-cased words."""
    text = text.lower()
    if not text.isascii() and SPACELESS.search(text):
        text = SPACELESS.sub(r" \g<0> ", WIDE_PUNCTUATION.sub(" ", text))
    return word_hashes(text)


@lru_cache(maxsize=32)
def _powers_to(base: int, bits: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64))))


def powers(base: int, n: int) -> np.ndarray:
    return _powers_to(base, max(16, n.bit_length()))[:n]


def rolling(words: np.ndarray, length: int = MIN_MATCH) -> np.ndarray:
    """Karp-Rabin hash of each run of `length` words."""
    n = max(0, len(words) - length + 1)
    # Prefix sums of word * base^position; dividing by base^start leaves a hash of the run alone.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64)))
    return mix((sums[length : length + n] - sums[:n]) * powers(_UNDO, n)) if n else sums[:0]


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in a run of `length` words from one of the marked starts."""
    change = np.zeros(len(starts) + length, np.int64)
    change[: len(starts)] += starts
    change[length:] -= starts
    return np.cumsum(change[:-1]) > 0


def free_runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of `length` words that are all free."""
    used = np.concatenate(([0], np.cumsum(~free)))
    at = np.flatnonzero(used[length:] == used[: len(used) - length])
    return at, rolling(words, length)[at]


def tiles(doc: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiling: (length, item position, document position), longest first, no word used twice.

    Each round finds the length of the longest run that both still have free, and marks the matches of
    that length in order. Lengths only fall and tiles do not overlap, so a passage of n words takes
    about the root of 2n rounds at most, and no round lists pairs of equal runs.
    """
    free_item, found = np.ones(len(item), bool), []
    free_doc = covered(np.isin(rolling(doc, min_match), rolling(item, min_match)), min_match)  # other words match nothing

    def shared(length: int) -> bool:
        return bool(np.isin(free_runs(item, free_item, length)[1], free_runs(doc, free_doc, length)[1]).any())

    longest = min(len(doc), len(item))
    while longest >= min_match and shared(min_match):
        length = min_match
        while length < longest:
            middle = (length + longest + 1) // 2
            if shared(middle):
                length = middle
            else:
                longest = middle - 1
        waiting, (at, runs), (places, theirs) = defaultdict(list), free_runs(item, free_item, length), free_runs(doc, free_doc, length)
        wanted = np.isin(theirs, runs)
        for d, run in zip(places[wanted][::-1].tolist(), theirs[wanted][::-1].tolist()):
            waiting[run].append(d)
        for i, run in zip(at.tolist(), runs.tolist()):
            while free_item[i : i + length].all() and waiting[run]:
                d = waiting[run].pop()  # a place once taken stays taken
                if free_doc[d : d + length].all():
                    free_item[i : i + length] = free_doc[d : d + length] = False
                    found.append((length, i, d))
        longest = length - 1
    return found


def needed_seeds(runs: np.ndarray, frequency: np.ndarray, words: int, min_coverage: float) -> np.ndarray:
    """Places of the runs of a passage of which a document must have one to cover `min_coverage` of its words.

    The others, the commonest ones, cover fewer words even if all of them are found.
    """
    order, gone, free = np.argsort(-frequency, kind="stable"), bytearray(words), min_coverage * words
    for k, place in enumerate(order.tolist()):
        free -= MIN_MATCH - sum(gone[place : place + MIN_MATCH])
        if free <= 1e-9:
            return order[k:]
        gone[place : place + MIN_MATCH] = b"\1" * MIN_MATCH
    return order[:0]


class Passages:
    """Benchmark passages with an index of the seeds that a contaminated document must have."""

    def __init__(self, rows: list[tuple[int | None, str]], min_coverage: float = MIN_COVERAGE):
        same: dict[bytes, list] = defaultdict(list)  # ids of the passages with the same words
        for number, text in rows:
            same[words_of(text).tobytes()].append(number)
        self.min_coverage = min_coverage
        self.items = [(ids, np.frombuffer(words, np.uint64)) for words, ids in same.items() if words]
        self.short: dict[int, dict[int, list]] = defaultdict(dict)  # by length and hash
        for ids, words in self.items:
            if len(words) < MIN_MATCH:
                self.short[len(words)][int(rolling(words, len(words))[0])] = ids
        runs = [rolling(words) for _, words in self.items]
        _, kind, counts = np.unique(np.concatenate([*runs, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
        frequencies = np.split(counts[kind], np.cumsum([len(r) for r in runs])[:-1]) if runs else []
        seeds = [r[needed_seeds(r, f, len(words), min_coverage)] for r, f, (_, words) in zip(runs, frequencies, self.items)]
        owner, hashes = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds]), np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        # One bit per upper hash bits tells most other runs apart without a search.
        self.shift = np.uint64(64 - max(16, int(len(hashes)).bit_length() + 6))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[hashes >> self.shift] = True

    def hits(self, text: str | None) -> list[dict]:
        """Passages of which this text covers enough words."""
        doc = words_of(text or "")
        runs = rolling(doc)
        seeds = np.unique(runs[self.maybe[runs >> self.shift]])
        low, high = (np.searchsorted(self.hashes, seeds, side).tolist() for side in ("left", "right"))
        found = []
        for k in sorted({k for a, b in zip(low, high) if a < b for k in self.owner[a:b].tolist()}):
            ids, words = self.items[k]
            if covered(np.isin(rolling(words), runs), MIN_MATCH).sum() < self.min_coverage * len(words):
                continue  # no tiling can cover enough
            tiled = tiles(doc, words)
            coverage = sum(t[0] for t in tiled) / len(words)
            if coverage >= self.min_coverage:
                found += [{"item": number, "coverage": coverage, "tiles": len(tiled)} for number in ids]
        for length, known in self.short.items():
            for h in known.keys() & set(rolling(doc, length).tolist()):
                found += [{"item": number, "coverage": 1.0, "tiles": 1} for number in known[h]]
        return found


def blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> list[DataFrame]:
    """The usable passages (item_id, text) in parts of about `block_chars` characters."""
    passages = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    total = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    number = 1 + total // block_chars
    return [passages.filter(F.pmod(F.xxhash64("text"), F.lit(number)) == n) for n in range(number)]


def contamination(passages: DataFrame, min_coverage: float = MIN_COVERAGE, text: str = TEXT) -> Column:
    """Array of the passages of one block (item, coverage, tiles) that each text contains."""
    known = Passages([tuple(r) for r in passages.collect()], min_coverage)  # travels with the function; Spark broadcasts large ones

    @F.arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        hit = pa.struct([("item", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())])
        return pa.array([known.hits(t.as_py()) for t in texts], pa.list_(hit))

    return find(F.col(text))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark passage it contains: doc_id, item_id, coverage, tiles.

    Case and punctuation do not matter. Passages of fewer than five words match as a whole; those
    without a word and null texts match nothing. A repeated passage reports each of its item ids, null
    for one without an id. An empty table of either kind gives no rows.
    """
    found = reduce(DataFrame.unionByName, [docs.select(ID, F.explode(contamination(b, min_coverage)).alias("hit")) for b in blocks(benchmark, block_chars)])
    return found.select(ID, F.col("hit.item").alias("item_id"), "hit.coverage", "hit.tiles")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that contain no benchmark passage, all columns."""
    first, *others = blocks(benchmark, block_chars)
    docs = docs.filter(F.size(contamination(first, min_coverage)) == 0)
    for block in others:
        docs = stored(docs).filter(F.size(contamination(block, min_coverage)) == 0)
    return docs


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark passage, with the passage and its coverage."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


ship_with_tasks(__name__)
