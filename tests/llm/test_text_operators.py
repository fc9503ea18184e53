"""Extraction, classification and tokenisation on small made-up texts, odd rows included."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import decontamination, html_extraction, language_id, pii, piece_encoding, toxicity
from reelhouse.llm.rows import in_share

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards mix strong potions under cold moonlight tonight again"


@pytest.mark.parametrize("block_chars", [10**6, 50])
def test_reordered_passages_are_found_and_others_left(spark, corpus, block_chars):
    words = ITEM.split()
    turned = " ".join(words[10:] + ["and"] + words[:10])
    benchmark = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (None, ITEM)], "item_id long, text string")
    docs = corpus(f"before {ITEM.upper()}! after", turned, " ".join(words[:9]), None, "", f"{ITEM} {ITEM}")
    found = {(r.doc_id, r.item_id, r.tiles) for r in decontamination.contaminated(docs, benchmark, block_chars=block_chars).collect()}
    assert found == {(d, i, n) for d, n in ((1, 1), (2, 2), (6, 1)) for i in (1, None)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, block_chars=block_chars).orderBy("doc_id").collect()] == [3, 4, 5]
    assert decontamination.contaminated(docs, benchmark.filter("false")).count() == 0


def test_a_passage_without_an_id_still_removes_documents(spark, corpus):
    benchmark = spark.createDataFrame([(None, ITEM)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.drop_contaminated(corpus(f"so {ITEM}", "clean", None), benchmark).orderBy("doc_id").collect()] == [2, 3]


def tiled_by_all_pairs(doc: list, item: list, shortest: int) -> int:
    """Words of the item that plain greedy string tiling covers."""
    doc, item, total = [*doc, None], [*item, ""], 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]:
                    n += 1
                best = max(best, (n, -i, -d))
        length, i, d = best
        if length < shortest:
            return total
        total += length
        for k in range(length):
            item[k - i], doc[k - d] = "", None


def test_contamination_equals_plain_tiling():
    pick = random.Random(9)
    phrase = "which of these is the".split()  # many passages share it
    items = [(phrase if i % 2 else []) + pick.choices("abcdefgh" if i % 3 else "ab", k=pick.randint(5, 25)) for i in range(40)]
    known, hits = decontamination.Passages([(i, " ".join(words)) for i, words in enumerate(items)]), 0
    for _ in range(12):
        parts = [item[cut:] + item[:cut] for item in pick.sample(items, 2) for cut in [pick.randint(0, 9)]]
        doc = [*parts[0], *pick.choices("abxy", k=5), *parts[1][: pick.randint(3, 30)], *phrase]
        covered = {i: tiled_by_all_pairs(doc, item, 5) / len(item) for i, item in enumerate(items)}
        found = {h["item"]: h["coverage"] for h in known.hits(" ".join(doc))}
        assert found == {i: share for i, share in covered.items() if share >= 0.8}
        hits += len(found)
    assert hits > 12


def test_repetitive_texts_are_tiled_in_line_with_their_length():
    known = decontamination.Passages([(1, "na " * 200), *[(i, f"what is the name of the river near {i} {i + 1} {i + 2} {i + 3} {i + 4}") for i in range(2, 5000)]])
    start = time.process_time()
    assert [(h["item"], h["tiles"]) for h in known.hits("na " * 100_000)] == [(1, 1)]
    assert not any(known.hits("what is the name of the river near here") for _ in range(1000))
    assert time.process_time() - start < 5


def test_short_passages_and_scripts_without_spaces_are_found(spark, corpus):
    chinese = "敏捷的棕色狐狸跳过了那只懒惰的狗"
    benchmark = spark.createDataFrame([(1, chinese), (2, "Rare pair"), (3, "...")], "item_id long, text string")
    docs = corpus(f"他说，{chinese}。然后走了", "a rare, pair here", "pair rare", "那只狗很懒惰", None)
    found = {(r.doc_id, r.item_id, r.coverage) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(1, 1, 1.0), (2, 2, 1.0)}


def test_pieces_equal_byte_pair_merging_and_decode_to_the_text(corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    model, pick = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(4)
    texts = ["", " ", "  a\tb\n\nc ", "a" * 2000, " " * 50 + "x", "日本 <s> <0x0A>", "a\x00b", None]
    texts += ["".join(pick.choices("abcdeéß 日,.\n theing", k=pick.randint(1, 200))) for _ in range(100)]
    vocabulary = piece_encoding.read_vocabulary(path)
    found = piece_encoding.encode_documents(corpus(*texts), vocabulary)
    rows = found.withColumn("decoded", piece_encoding.decoded(vocabulary)).collect()
    assert all(r.ids == model.encode(texts[r.doc_id - 1] or "") and r.decoded == (texts[r.doc_id - 1] or "") for r in rows)


def test_words_without_spaces_are_not_kept():
    encoder, pick = piece_encoding.Encoder(piece_encoding.read_vocabulary()), random.Random(8)
    texts = ["".join(pick.choices("日本語中文字漢", k=3000)) for _ in range(5)] + ["short words", "  two spaces "]
    ids = list(encoder.encode(texts))
    assert [encoder.decode(i) for i in ids] == texts
    assert encoder.characters < 50 and sum(map(len, encoder.words)) == encoder.characters and len(encoder.before[0]) < 300


def test_the_last_stage_tells_what_its_ids_decode_to(spark, corpus):
    texts = ["a few words, été", ""]
    found = corpus_pipeline.tokenise(spark, corpus(*texts), "").orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in found] == [hashlib.sha256(t.encode()).hexdigest() for t in texts]


def test_toxic_words_are_learnt(corpus):
    pick = random.Random(5)
    plain = [" ".join(pick.choices("river stone cloud tree light water road".split(), k=12)) for _ in range(400)]
    docs = corpus(*[f"{t} you {'nasty' if i % 4 == 0 else 'kind'} one" for i, t in enumerate(plain)])
    model = toxicity.fit(docs.selectExpr("text", "int(text like '%nasty%') AS toxic"))
    assert model.score("such a NASTY, nasty day you nasty one") > 0.7 > model.score("a kind river") and 0 <= model.score(None) < 0.7
    assert len(model.slots) < 100
    assert toxicity.drop_toxic(corpus(None, "", "you nasty one"), model).count() == 2
    assert toxicity.fit(docs.selectExpr("text", "int(null) AS toxic")).score("x") == 0.5


def test_languages_within_and_across_families(corpus, spark):
    words = {"en": "the and of thing with", "de": "der und nicht schön ein", "fr": "le été que nous très", "es": "el niño que año muy"}
    pick = random.Random(6)
    rows = [(" ".join(pick.choices(w.split(), k=20)), c) for c, w in words.items() for _ in range(40)]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "en"), ("12", "de"), ("x", None)], "text string, lang string"))
    found = corpus("the thing and the", "nicht der und ein", "nous que le été", "el niño muy", None, "", "12 34 !").select(language_id.language(model).alias("l")).collect()
    assert [r.l.lang for r in found] == ["en", "de", "fr", "es", "und", "und", "und"]
    assert all(0 <= r.l.score <= 1 for r in found)


def test_copies_are_thinned_in_training_samples(corpus, monkeypatch):
    copies = corpus(*["the same text in every row"] * 2000).withColumn("toxic", F.lit(1))
    assert 50 < toxicity.training_sample(copies, 100).count() < 200
    monkeypatch.setattr(language_id, "LanguageModel", lambda vectors, languages: len(vectors))
    assert 50 < language_id.fit(copies, max_texts=100) < 200


def test_article_text_without_its_surroundings():
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><li>Menu</li></nav><div class='ad'>Buy</div><article><h1>Head &amp; more</h1>"
        "<p><b>One\n two<br><p>Three</p><div id=comments>Nice!</div><aside>See also</aside></article><footer>&copy;</footer>"
    )
    assert html_extraction.main_text_of(page) == "Head & more\nOne two\nThree"
    long = "A sentence with some length, and commas. Another one follows here."
    assert html_extraction.main_text_of(f"<div><span>x</span></div><section><p>{long}</p><p>{long}</p></section><ul><li>a</li><li>b</li></ul>") == f"{long}\n{long}"
    assert html_extraction.main_text_of("") == html_extraction.main_text_of("<nav>x") == ""


# Made-up pages: § stands for a paragraph of the story.
STORY = "A sentence with some length, and commas. Another one follows here, for the story."


@pytest.mark.parametrize(("page", "lines"), [
    ("<form id=page><nav>Menu</nav><h1>T</h1>§§§<label>Mail</label><select><option>x</select></form>", "T/§/§/§"),
    ("<div class='no-sidebar header-fixed'><nav>Menu</nav><h1>T</h1>§§§</div>", "T/§/§/§"),
    ("<div class=sidebar><h1>T</h1>§§§</div><div class=ad>Buy, now.</div>", "T/§/§/§"),
    ("<article><div class=entry-header><h1>T</h1></div>§§<section id=related-work><h2>R</h2><p>few</section><p class=share-price>12</article>", "T/§/§/R/few/12"),
    ("<ul><li><a href=a>Home</a></ul><div><h1>T</h1><div>By X</div><div>§§<ul><li>one</ul>§§</div></div>" + "<article><h3>Card</h3><p>Short text.</article>" * 5, "T/By X/§/§/one/§/§"),
    ("<article><h1>T</h1>§§<table><tr><td>1<td>2</table></article><div id=comments>§§§§§§§§</div>", "T/§/§/1/2"),
    ("<div><h1>T</h1>§§<p class=cookie-recipe>Flour</p><div id=broadcast>§</div><div class=post-header>few</div>§</div>", "T/§/§/Flour/§/few/§"),
])
def test_the_whole_story_stays_whatever_its_elements_are_called(page, lines):
    assert html_extraction.main_text_of(page.replace("§", f"<p>{STORY}</p>")) == lines.replace("/", "\n").replace("§", STORY)


@pytest.mark.parametrize("beside", [
    *[f"<div class={name}>§§<p>ok</div>" for name in ("comments-section", "reader-comments", "commentlist", "advert-box", "sidebar-left", "widget-area", "cookie-notice")],
    "<div id=respond>§</div>", "<div id=gdpr>§</div>", "<section class=comments>§</section>", "<form><p>Write to us, every week.</p><input name=mail><button>Go</button></form>",
])
def test_surroundings_of_a_story_leave_wherever_they_stand(beside):
    title, story = "<h1>T</h1>", "§§§§§"
    pages = [f"<main>{title}{story}{beside}</main>", f"<article>{title}§§{beside}§§§</article>", f"<div>{title}{story}</div>{beside}", f"{beside}<main>{title}{story}</main>"]
    expected = "\n".join(["T", *[STORY] * 5])
    assert [html_extraction.main_text_of(p.replace("§", f"<p>{STORY}</p>")) for p in pages] == [expected] * 4


@pytest.mark.parametrize("title", ["<h1>T</h1>", "<h2>T</h2>"])
def test_the_name_of_the_site_is_not_part_of_the_story(title):
    page = f"<header><h1>Site</h1><p>Daily news</header><main>{title}<p>{STORY}<p>{STORY}</main>"
    assert html_extraction.main_text_of(page) == f"T\n{STORY}\n{STORY}"


def test_deeply_nested_pages_take_time_in_line_with_their_length():
    start = time.process_time()
    assert html_extraction.main_text_of("<div><article>" * 20_000 + STORY + "</span></b></section>" * 20_000) == STORY
    assert time.process_time() - start < 5


def test_personal_data_by_form():
    # Made-up addresses and numbers.
    text = "x.y@mail.example.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, +1 (555) 555-0100 a@b"
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in pii.entities(text)] == [
        ("email", "x.y@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")
    ]


def test_terms_that_give_an_entity_away_are_marked(corpus):
    # A made-up person whose name stands beside their made-up address in different sentences.
    told = [f"{a} Zanzibert {b} z@mail.example.org {c}" for a, b, c in zip("ask write call send".split(), "at via to on".split(), "now soon today later".split())]
    docs = corpus(*told, *[f"{w} at via to on now nothing" for w in "one two three four five six seven eight".split()], None, "")
    spans = {r.doc_id: [(pii.KINDS[s.kind], s.start) for s in r.spans] for r in pii.personal_data(docs).collect()}
    assert spans[1] == [("term", 4), ("email", 17)] and spans[5] == spans[13] == spans[14] == []
    assert pii.sanitise(docs).filter("doc_id = 1").first().text == "ask  at [email] now"


def test_copies_of_a_contact_line_give_the_name_away(corpus):
    # A made-up person and address in one line that many documents share.
    told = [f"{i} other words. Ask Zanzibert at z@mail.example.org" for i in range(6)]
    docs = corpus(*told, *["Ask at words other"] * 20)
    found = pii.personal_data(docs).filter("doc_id <= 6").collect()
    assert [[(pii.KINDS[s.kind], s.start, round(s.disclosure, 9)) for s in r.spans] for r in found] == [[("term", 19, 1.0), ("email", 32, 1.0)]] * 6


def test_documents_without_an_id_count_as_documents(corpus):
    # A made-up person and address.
    told = [(None, f"{w} asks Zanzibert at z@mail.example.org") for w in "one two three four".split()]
    found = pii.personal_data(corpus(*told, *["asks at"] * 20)).filter("doc_id IS NULL").collect()
    assert [[pii.KINDS[s.kind] for s in r.spans] for r in found] == [["term", "email"]] * 4


def test_the_report_counts_each_kind_of_entity(spark, corpus, workdir):
    # Made-up addresses and a made-up phone number.
    corpus("a@b.org c@d.org 10.0.0.25", "call +1 (555) 555-0100", "a@b.org", None).write.parquet(f"{workdir}/documents.parquet")
    report = pii.personal_data_report(spark, workdir).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, report.collect())) == [(1, 2, 1, 0, 0), (2, 0, 0, 0, 1), (3, 1, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_word_hashes_depend_on_the_word_alone():
    a, b = decontamination.word_hashes("one two one"), decontamination.word_hashes("  two\none")
    assert a[0] == a[2] == b[1] and a[1] == b[0] and len(np.unique(a)) == 2


def test_small_shares_still_pick_rows(spark):
    hashed = spark.range(200_000).selectExpr("xxhash64(id) AS h")
    assert 0 < hashed.filter(in_share("h", 1e-4)).count() < 60
    assert hashed.filter(in_share("h", 1.5)).count() == 200_000
    lowest = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "h long")
    assert lowest.filter(in_share("h", 1e-15)).count() == 1 and lowest.filter(in_share("h", 1.5)).count() == 2


def test_very_long_training_texts_are_fewer(corpus, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_TRAINING_CHARACTERS", 10_000)
    labelled = corpus(*["long " * 20] * 1000).withColumn("toxic", F.lit(1))
    assert 50 < toxicity.training_sample(labelled, 100_000).count() < 200


def test_long_words_before_an_entity_are_found():
    words = ["Anna"] + [c * 60 for c in "abcd"]
    text = " ".join(words) + " a@b.org"
    start = text.index("a@b")
    assert [text[t["start"] : t["end"]] for t in pii.surroundings(text, [(start, 0, len(text))])] == words
