"""Phrase collocations against a brute-force count; all texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from reelhouse.llm import phrase_mining

DOCS = "doc_id long, text string, lang string, n long, score string"


def brute_force(docs, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    frequent = {p: n for p, n in counts.items() if n >= min_count}
    found = {}
    for (lang, p), a in frequent.items():
        if len(p) < 2:
            continue
        longer = [q for (other, q), n in frequent.items() if other == lang and len(q) > len(p) and n >= a]
        if any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
            continue
        n = totals[lang]
        cuts = [(1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], n))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize(("trie_limit", "burst"), [(500_000, 4096), (60, 3)])
def test_collocations_match_brute_force(spark, monkeypatch, trie_limit, burst):
    monkeypatch.setattr(phrase_mining, "TRIE_LIMIT", trie_limit)
    monkeypatch.setattr(phrase_mining.PhraseTrie.__init__, "__defaults__", (burst,))
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "é\x1fß", "纽约", "a\x01", "a", "x y"]
    weights = [9, 3, 7, 4, 4, 2, 2, 2, 3, 1]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in rng.choices(words, weights, k=60)) for _ in range(60)]
    docs = [(t, rng.choice(["en", "en", "fr", None])) for t in texts] + [(None, "en"), ("", None), ("the of " * 400, "fr")] + [("new york times", "de")] * 4
    table = spark.createDataFrame([(i, t, lang, 1, "other column") for i, (t, lang) in enumerate(docs)], DOCS).repartition(5)
    found = phrase_mining.collocations(table, min_count=4, top=50)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, 4, 50)


def test_merged_prefixes_keep_what_neighbours_may_complete():
    rows = [("en", b"a b c ", 1), ("en", b"a b d ", 2), ("en", b"a e ", 1), ("en", b"b c ", 9), ("en", b"z y ", 1)]
    found = set(phrase_mining.merged_prefixes(iter(rows), 3))
    assert found == {("en", b"a b c", 1), ("en", b"a b", 3), ("en", b"b c", 9), ("en", b"z y", 1)}


def test_empty_table_gives_no_phrases(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], DOCS)).count() == 0
