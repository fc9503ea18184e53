"""Source mixing: targets against a step-by-step sharing, and copies against their promises."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import source_mixing

DOCS = "doc_id long, text string, source string, size string, target string"


def shared_out(sources, share, max_copies):
    """Targets by handing out the excess again until no source is above its bound."""
    targets = dict.fromkeys(sources, 0.0)
    left, open_sources = share * sum(size for size, _ in sources.values()), dict(sources)
    while open_sources:
        level = left / sum(w for _, w in open_sources.values())
        full = {s: size * max_copies for s, (size, w) in open_sources.items() if size * max_copies <= level * w}
        if not full:
            return targets | {s: level * w for s, (_, w) in open_sources.items()}
        targets |= full
        left -= sum(full.values())
        open_sources = {s: v for s, v in open_sources.items() if s not in full}
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_targets_share_out_the_excess(spark, share):
    sources = {"a": (1000, 3), "b": (10, 3), "c": (400, 1), None: (50, 2), "d": (0, 1), "e": (70, 2)}
    table = spark.createDataFrame([(s, size, w) for s, (size, w) in sources.items()], "source string, source_size long, weight int")
    found = {r.source: r.target for r in source_mixing.source_targets(table, share, 2.0).collect()}
    assert found == pytest.approx(shared_out(sources, share, 2.0))


def test_copies_meet_each_target(spark):
    docs = [(i, "word " * (i % 50), f"s{i % 7}" if i % 3 else "hot", "other", "column") for i in range(3000)]
    table = spark.createDataFrame(docs, DOCS).repartition(7)
    sizes = source_mixing.measured(table)
    targets = source_mixing.source_targets(source_mixing.source_sizes(sizes).withColumn("weight", F.lit(1)), 1.3, 2.0)
    copies = source_mixing.sampled_copies(sizes, targets).collect()
    assert len(copies) == len(docs)
    taken = Counter()
    for r in copies:
        rate = r.target / r.source_size
        assert int(rate) <= r.copies <= int(rate) + 1
        taken[r.source] += r.copies * r.size
    for source, target in {(r.source, r.target) for r in copies}:
        assert abs(taken[source] - target) <= 50  # the longest document
    again = source_mixing.sampled_copies(source_mixing.measured(table.repartition(3)), targets)
    assert {(r.doc_id, r.copies) for r in again.collect()} == {(r.doc_id, r.copies) for r in copies}


def test_mixed_documents_keep_odd_rows(spark):
    rows = [(1, "a b", "x", "s", "t")] * 3 + [(None, "c", None, "s", "t"), (2, None, "x", "s", "t"), (3, "only words", "left out", "s", "t")]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("x", 1), (None, 1)], "source string, weight int")
    mixed = source_mixing.mix_documents(docs, weights, share=2.0)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {1: 6, None: 2, 2: 2}
    assert source_mixing.mix_documents(docs.limit(0), weights).count() == 0
