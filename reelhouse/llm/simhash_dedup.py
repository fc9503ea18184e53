"""SimHash near-duplicates with pivot distance tables.

A 64-bit fingerprint is the bitwise majority of the hashes of a text's word shingles; texts are near
copies when their fingerprints differ in few bits. Fingerprints within k bits agree on enough of any
division into blocks, so those that share the chosen blocks meet in one bucket; no pair of them is
missed. Inside a bucket each fingerprint gets a table of its distances to fixed pivot fingerprints.
By the triangle inequality, two fingerprints whose tables differ by more than k anywhere cannot be
within k bits and are discarded; the rest are compared bit by bit.

Only distinct fingerprints enter the search. A large bucket of near copies is covered by leaders:
every member within k bits of a leader links to it, and two leaders' groups need one link between
them, so the links of a bucket never outnumber its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelhouse.llm.components import component_roots
from reelhouse.llm.rows import ID, TEXT, TEXT_KEY, keep_rows, keyed, stored
from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Mean number of fingerprints of unrelated texts that may meet in a bucket.
BUCKET = 64
#: Buckets above this size are linked through leaders.
SMALL = 128
#: Fingerprints of one bucket that one task compares; larger buckets are spread over several.
LARGE = 50_000
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, dtype=np.uint64)


def fingerprint_of(text: str, shingle: int = SHINGLE) -> int:
    """Majority of the XXH64 hashes of all `shingle`-word sequences, as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[width - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str = TEXT, shingle: int = SHINGLE) -> Column:
    """SimHash column of a text column; a text without words has fingerprint zero."""

    @F.arrow_udf(LongType())
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "", shingle) for t in texts], pa.int64())

    return compute(F.col(text))


def block_masks(max_bits: int, fingerprints: int) -> list[int]:
    """Bit masks such that two fingerprints within `max_bits` agree on at least one of them in full.

    64 bits are cut into max_bits + c blocks; c of them are always untouched by `max_bits` changes.
    A larger c gives more masks of more bits, and is taken as the number of fingerprints asks for it.
    """
    for chosen in range(1, 65 - max_bits):
        edges = np.linspace(0, 64, max_bits + chosen + 1).round().astype(int)
        blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
        masks = [sum(c) for c in combinations(blocks, chosen)]
        if fingerprints <= BUCKET << min(m.bit_count() for m in masks) or len(masks) > 300:
            return masks
    return [(1 << 64) - 1]


def _pairs_in(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of equal group; both arrays are sorted by group."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(prints))
    for step in range(1, len(prints)):
        left = left[left + step < len(prints)]
        left = left[groups[left] == groups[left + step]]
        if not len(left):
            return
        a = left
        for p in range(len(PIVOTS)):
            a = a[np.abs(table[a, p] - table[a + step, p]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        yield prints[a], prints[a + step]


def _linked_by_leaders(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join a large bucket's fingerprints into the same components as all its pairs would."""
    leaders, members, left = [], [], prints
    while len(left):
        near = np.bitwise_count(left ^ left[0]) <= max_bits
        leaders.append(left[0])
        members.append(left[near])
        yield members[-1][1:], np.full(len(members[-1]) - 1, left[0])
        left = left[~near]
    heads, root = np.array(leaders), np.arange(len(leaders))
    table = np.bitwise_count(heads[:, None] ^ PIVOTS).astype(np.int8)
    for i in range(len(heads)):
        later = np.arange(i + 1, len(heads))
        for p in range(len(PIVOTS)):
            later = later[np.abs(table[later, p] - table[i, p]) <= 3 * max_bits]
        later = later[np.bitwise_count(heads[later] ^ heads[i]) <= 3 * max_bits]
        for j in later[np.argsort(np.bitwise_count(heads[later] ^ heads[i]))]:
            if root[i] == root[j]:
                continue
            a = members[i][np.bitwise_count(members[i] ^ heads[j]) <= 2 * max_bits]
            b = members[j][np.bitwise_count(members[j] ^ heads[i]) <= 2 * max_bits]
            for x in a:
                close = b[np.bitwise_count(b ^ x) <= max_bits]
                if len(close):
                    yield np.array([x]), close[:1]
                    root[root == root[j]] = root[i]
                    break


def links_in_buckets(batches: Iterator[pa.RecordBatch], max_bits: int = MAX_BITS) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of one bucket; rows come sorted by (mask, bucket), a bucket may span batches."""

    def linked(mask: np.ndarray, bucket: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.concatenate(([True], (mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1])))
        group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(prints)))
        small = (sizes[group] > 1) & (sizes[group] <= SMALL)
        found = list(_pairs_in(group[small], prints[small], max_bits))
        for g in np.flatnonzero(sizes > SMALL):
            found += _linked_by_leaders(prints[starts[g] : starts[g] + sizes[g]], max_bits)
        if found:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["x", "y"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        part[2] = part[2].view(np.uint64)
        if held and (part[0][-1], part[1][-1]) == (held[0][0][0], held[0][1][0]):
            held.append(part)  # still the bucket that is being held
            continue
        part = [np.concatenate(x) for x in zip(*held, part)]
        last = int(np.flatnonzero((part[0] != part[0][-1]) | (part[1] != part[1][-1]))[-1:].sum() + 1) if (part[0][0], part[1][0]) != (part[0][-1], part[1][-1]) else 0
        if last:
            yield from linked(*(x[:last] for x in part))
        held = [[x[last:] for x in part]]
    if held:
        yield from linked(*(np.concatenate(x) for x in zip(*held)))


def _split_large(spread: DataFrame) -> DataFrame:
    """Buckets of more than LARGE fingerprints cut into parts, with one new bucket for every two parts.

    Any two fingerprints of the bucket still meet, and no task holds more than about LARGE of them.
    """
    parts = F.ceil(2 * F.count(F.lit(1)) / LARGE)
    large = stored(spread.groupBy("mask", "bucket").agg(parts.alias("parts")).filter(F.col("parts") > 2))
    if large.isEmpty():
        return spread
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.xxhash64("bucket", F.least(own, k), F.greatest(own, k)))
    buckets = F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(meetings)
    return spread.join(large, ["mask", "bucket"], "left").select("mask", F.explode(buckets).alias("bucket"), "fp")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(x, y) links that connect all of the distinct fingerprints `fp` within `max_bits` of each other."""
    masks = block_masks(max_bits, prints.count())
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bucket")) for i, m in enumerate(signed)])
    spread = _split_large(prints.select(F.explode(keys).alias("k"), "fp").select("k.mask", "k.bucket", "fp"))
    return (
        spread.repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
        .mapInArrow(lambda batches: links_in_buckets(batches, max_bits), "x long, y long")
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, text key, fp, component_id and kept.

    component_id is the smallest doc_id reachable through fingerprints that differ in at most
    `max_bits` bits; `kept` marks one document of each component (the smallest id, then text key).
    A null text has no words. Rows repeated with the same id and text share one result. An empty
    table gives none; a null id counts as larger than every other.
    """
    rows = stored(keyed(docs).select(ID, TEXT_KEY, fingerprint(TEXT, shingle).alias("fp")))
    first = F.min(F.struct(F.col(ID).isNull().alias("no_id"), F.col(ID).alias("id"), F.col(TEXT_KEY).alias("key")))
    prints = stored(rows.groupBy("fp").agg(first.alias("first")))
    roots = stored(component_roots(fingerprint_links(prints.select("fp"), max_bits)))
    # Both written out, so that the join shuffles both sides and adaptive execution can split a very large component.
    labelled = stored(prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root")))
    heads = stored(labelled.groupBy("root").agg(F.min("first").alias("head")))
    by_print = labelled.join(heads, "root").select("fp", "head")
    kept = F.col(ID).eqNullSafe(F.col("head.id")) & (F.col(TEXT_KEY) == F.col("head.key"))
    return rows.join(by_print, "fp").select(ID, TEXT_KEY, "fp", F.col("head.id").alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each group of near copies, all columns."""
    return keep_rows(docs, near_duplicates(docs, shingle, max_bits).filter("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document of the corpus."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(ID, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


ship_with_tasks(__name__)
