"""Deduplication operators against brute force on small made-up texts, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelhouse.llm import exact_dedup, line_dedup, simhash_dedup, substring_dedup
from reelhouse.llm.components import component_roots
from reelhouse.llm.rows import keep_rows, text_key


def test_exact_duplicates_keep_the_smallest_id(corpus):
    docs = corpus((5, "a  b"), (3, "a\tb"), (4, None), (9, ""), (7, "A b"), (None, "a b"))
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {5: (3, 3, False), 3: (3, 3, True), None: (3, 3, False), 4: (4, 2, True), 9: (4, 2, False), 7: (7, 1, True)}


def test_exact_duplicates_match_brute_force(corpus):
    pick = random.Random(3)
    rows = [(i, "".join(pick.choices("ab \t\n\r\u00a0", k=pick.randint(0, 4)))) for i in range(400)]
    groups = {}
    for number, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(number)
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(corpus(*rows)).collect()} == expected


def test_fingerprints_match_brute_force(spark, corpus):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["Ab", "c", "été", "ÉTÉ", "x\u00a0y", "1,"], k=pick.randint(0, 30))) for _ in range(60)] + [None, " \t ", "one"]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = corpus(*texts).select("doc_id", simhash_dedup.fingerprint("text").alias("fp")).collect()
    assert {r.doc_id: r.fp % 2**64 for r in found} == {i: fingerprint(t) for i, t in enumerate(texts, 1)}


def test_repeated_rows_stay_once_and_keep_other_columns(corpus):
    docs = corpus((1, "x"), (1, "x"), (1, "y"), (2, "x")).withColumnRenamed("source", "keep_id")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "x"), (1, "y")]


def test_kept_rows_move_their_texts_once(spark, corpus):
    docs = corpus((0, "x"), (None, "x"), (None, "x"), (0, "y"), (2, "x"))
    kept = keep_rows(docs, docs.filter("doc_id IS NULL OR text = 'y'").select("doc_id", text_key().alias("_text_key")))
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("0", "y"), ("None", "x")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = keep_rows(docs, docs.select("doc_id", text_key().alias("_text_key")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # the documents and the kept keys


def test_frequent_and_rare_digests_agree(corpus):
    docs = corpus(*["same"] * 300, *[f"text {i % 150}" for i in range(300)])
    rows = [exact_dedup.exact_duplicates(docs, support).drop("_text_key").collect() for support in (0.3, 0.001)]
    assert sorted(rows[0]) == sorted(rows[1])


def test_common_lines_leave_every_document(corpus):
    docs = corpus(*[f"own {i}\n  SHARED line \n" for i in range(10)], "shared line\nshared line", None, "")
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_common_lines(docs).collect()}
    assert found[1] == (3, 1, "own 0\n")
    assert found[11] == (2, 2, "") and found[12] == found[13] == (1, 0, "")


def test_first_line_can_stay_and_long_documents_use_many_words(corpus):
    lines = [f"l{i}" for i in range(200)]
    docs = corpus("\n".join(lines), "\n".join(reversed(lines)))
    found = {r.doc_id: r.text for r in line_dedup.drop_common_lines(docs, min_documents=2, keep_first=True).collect()}
    assert found == {1: "\n".join(lines), 2: ""}


def test_dropped_lines_match_brute_force(corpus):
    pick = random.Random(7)
    pool = ["", "  ", "Menu", " menu\t", "MENU\r", "Été", "été", *[f"line {i}" for i in range(40)]]
    texts = ["\n".join(pick.choices(pool, k=pick.randint(0, 12))) for _ in range(40)] + [None, "\n" * 300 + "menu\n" * 200 + "own"]
    rows = [*enumerate(texts, 1), (None, "menu\nx"), (1, texts[0]), (1, "menu\nother"), (1, "menu\nother")]

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = Counter(k for _, text in {(i, t or "") for i, t in rows} for k in {key(line) for line in text.split("\n")} if k)
    expected = []
    for number, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if holders[key(line)] < 10]
        expected.append((str(number), len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert 0 < sum(n >= 10 for n in holders.values()) < len(holders)
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_common_lines(corpus(*rows)).collect()) == sorted(expected)


def test_lines_are_moved_and_sorted_once_to_find_first_occurrences(corpus, monkeypatch):
    plans = []
    monkeypatch.setattr(line_dedup, "stored", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or rows)
    line_dedup.keep_bitmaps(corpus("a\nb"))
    assert plans[0].count("Exchange") == plans[0].count("Sort [") == 1 and "Aggregate" not in plans[0]


@pytest.mark.parametrize("bucket", [100_000, 20])
def test_repeated_passages_match_brute_force(corpus, monkeypatch, bucket):
    monkeypatch.setattr(substring_dedup, "BUCKET", bucket)
    pick = random.Random(2)
    passage = " ".join(pick.choices("abcdefgh", k=14))
    texts = [" ".join(pick.choices("abcdefghijkl", k=pick.randint(0, 30))) for _ in range(30)]
    texts = [f"{t} {passage} {t[:9]}" if i % 3 == 0 else t for i, t in enumerate(texts)] + ["z " * 60, "y\n" * 9, None, ""]
    window, split = 10, [(t or "").split() for t in texts]
    counts = Counter(tuple(w[k : k + window]) for w in split for k in range(len(w) - window + 1))
    expected = {}
    for number, w in enumerate(split, 1):
        gone = {k + j for k in range(len(w) - window + 1) if counts[tuple(w[k : k + window])] > 1 for j in range(window)}
        expected[number] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(corpus(*texts), window).collect()} == expected


@pytest.mark.parametrize("large", [50_000, 60])
def test_links_connect_the_same_components_as_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(simhash_dedup, "LARGE", large)
    pick = np.random.default_rng(1)
    centre = int(pick.integers(0, 2**63))
    near = [centre ^ sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 7), replace=False)) for _ in range(700)]
    prints = np.unique(np.array(near + pick.integers(0, 2**64, 300, dtype=np.uint64).tolist(), np.uint64))
    root = np.arange(len(prints))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            root[root == root[j]] = root[i]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long"))
    found = dict(map(tuple, component_roots(links).collect()))
    labels = [found.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len(set(zip(labels, root.tolist()))) == len(set(labels)) == len(set(root.tolist()))


def test_near_copies_and_wordless_texts_share_groups(corpus):
    words = " ".join(f"w{i}" for i in range(400))
    docs = corpus((8, words), (2, words.upper()), (3, None), (4, " \n"), (6, "something else entirely"))
    found = {r.doc_id: (r.component_id, r.kept) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert found == {8: (2, False), 2: (2, True), 3: (3, True), 4: (3, False), 6: (6, True)}


def test_block_masks_miss_no_pair():
    pick = np.random.default_rng(3)
    for size in (100, 10**6, 10**9):
        masks = simhash_dedup.block_masks(4, size)
        for _ in range(200):
            flips = sum(1 << int(b) for b in pick.choice(64, 4, replace=False))
            assert any(flips & m == 0 for m in masks)


def test_empty_tables_give_no_rows(corpus):
    none = corpus("x").filter("false")
    for operator in (exact_dedup.exact_duplicates, line_dedup.drop_common_lines, simhash_dedup.near_duplicates, substring_dedup.remove_repeats):
        assert operator(none).count() == 0


def test_rows_repeated_with_their_text_lose_it(corpus):
    passage, own = " ".join(f"w{i}" for i in range(50)), " ".join(f"own{i}" for i in range(40))
    docs = corpus(*[(1, f"{passage} end")] * 3000, *[(2, "too short")] * 5, (3, f"{own} {passage}"), (4, own + " alone"), (None, passage), (None, passage))
    found = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == {(1, 51, 51, ""), (2, 2, 0, "too short"), (3, 90, 90, ""), (4, 41, 40, "alone"), (None, 50, 50, "")}
