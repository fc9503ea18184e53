r"""Personal data: patterns find entities, corpus statistics find the words that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Removing them is not
enough when the words around them identify the same person. How much a term discloses an entity is
measured over the whole corpus: the pointwise mutual information of the two, as a share of the
entity's own information content. At 1 the term occurs nowhere but beside that entity, and whoever
reads it knows the entity; near 0 the two are unrelated. Terms above a threshold are marked as well,
to be generalised or, when they disclose nearly everything, removed.

Only words beside an entity become candidates, so the statistics grow with the entities found, while
the frequencies behind them are counted over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.hashing import word_hashes
from reelhouse.llm.rows import ID, TEXT, TEXT_KEY, keyed, match_rows, stored, text_key
from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

#: Kinds of entity, then the kind of disclosing terms; spans that start together keep this order.
KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an entity that may disclose it.
BESIDE = 5
#: Documents in which a term must occur beside an entity to be judged.
MIN_TOGETHER = 3
#: Share of the entity's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.95

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[A-Za-z0-9\u0080-\U0010ffff]+")
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and a domain with a dot; walks from each @, so long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the personal data in a text, in order; code points, end exclusive."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _terms_before(text: str, end: int) -> list[tuple[int, int]]:
    """Spans of the last few words before a place, looked for further back until there are enough."""
    reach = 40 * BESIDE
    while True:
        cut = max(0, end - reach)
        found = [m.span() for m in TERM.finditer(text, cut, end) if m.start() > cut or not cut]
        if len(found) >= BESIDE or not cut:
            return found[-BESIDE:]
        reach *= 4


def surroundings(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    """Terms within a few words of each entity, outside all entities: entity, term hash, span.

    `new_entity` and `new_term` mark the first row of each entity, and of each term beside it, so that
    counting them over the corpus counts documents.
    """
    terms, seen = [], set()
    for start, kind, end in found:
        before = _terms_before(text, start)
        after = [m.span() for _, m in zip(range(BESIDE), TERM.finditer(text, end))]
        spans = [(a, b) for a, b in before + after if not any(a < e and s < b for s, _, e in found)]
        if spans:
            hashes = word_hashes(" ".join(text[a:b] for a, b in spans).lower()).view(np.int64)
            name = f"{KINDS[kind]}:{text[start:end]}"
            for term, (a, b) in zip(hashes.tolist(), spans):
                terms.append({"entity": name, "term": term, "new_entity": name not in seen, "new_term": (name, term) not in seen, "start": a, "end": b})
                seen |= {name, (name, term)}
    return terms


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
NEAR = pa.struct([("entity", pa.string()), ("term", pa.int64()), ("new_entity", pa.bool_()), ("new_term", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())])


def scan(text: str = TEXT) -> Column:
    """Struct of the entities' spans and the terms beside them."""

    @F.arrow_udf("struct<found:array<struct<start:int,kind:int,end:int>>,near:array<struct<entity:string,term:long,new_entity:boolean,new_term:boolean,start:int,end:int>>>")
    def search(texts: pa.Array) -> pa.Array:
        found, near = [], []
        for t in texts:
            text = t.as_py() or ""
            spans = entities(text)
            found.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            near.append(surroundings(text, spans))
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(SPAN)), pa.array(near, pa.list_(NEAR))], ["found", "near"])

    return search(F.col(text))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """(term, documents): in how many documents of the corpus each word occurs, by word hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.unique(word_hashes((t.as_py() or "").lower())) for t in batch.column(0)]
            terms, documents = np.unique(np.concatenate(words or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents)], ["term", "documents"])

    return docs.select(TEXT).mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def disclosures(near: DataFrame, docs: DataFrame, threshold: float = GENERALISE, min_together: int = MIN_TOGETHER) -> DataFrame:
    """(entity, term, disclosure) of the terms that disclose at least `threshold` of an entity.

    `near` has the terms beside the entities of each document. Entities, terms and the two together
    are all counted in documents, copies included, so a term that occurs only beside its entity
    discloses it fully, however often the passage is copied. A term counts from `min_together` documents
    on; with 1, people found in a single document are protected too, at the price of more common words.
    """
    total = docs.count()
    together = near.groupBy("entity", "term").agg(F.count_if("new_term").alias("together")).filter(F.col("together") >= min_together)
    known = near.groupBy("entity").agg(F.count_if("new_entity").alias("entity_documents"))
    judged = together.join(known, "entity").join(term_frequencies(docs), "term")
    information = F.ln(F.lit(float(total)) / F.col("entity_documents"))
    mutual = F.ln(F.lit(float(total)) * F.col("together") / (F.col("entity_documents") * F.col("documents")))
    return judged.select("entity", "term", F.when(information > 0, mutual / information).alias("disclosure")).filter(F.col("disclosure") >= threshold)


def personal_data(docs: DataFrame, threshold: float = GENERALISE, min_together: int = MIN_TOGETHER) -> DataFrame:
    """Spans of personal data of every document: doc_id, text key, `base` and `spans`, sorted.

    `base` are the entities found by form. `spans` adds the terms beside them that disclose them;
    each span has start, kind (an index into KINDS), end and disclosure (1 for entities). Null and
    empty texts have no spans; rows repeated with the same text share one result.
    """
    rows = stored(keyed(docs).select(ID, TEXT_KEY, scan().alias("s")).select(ID, TEXT_KEY, "s.*"))
    near = rows.select(ID, TEXT_KEY, F.explode("near").alias("n")).select(ID, TEXT_KEY, "n.*")
    term = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "disclosure")
    added = near.join(disclosures(near, docs, threshold, min_together), ["entity", "term"]).groupBy(ID, TEXT_KEY, "start", "end").agg(F.max("disclosure").alias("disclosure"))
    added = added.groupBy(ID, TEXT_KEY).agg(F.collect_list(term).alias("added"))
    base = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(1.0).alias("disclosure")))
    found = match_rows(rows.select(ID, TEXT_KEY, base.alias("base")), added)
    return found.select(ID, TEXT_KEY, "base", F.array_sort(F.concat("base", F.coalesce("added", F.array_except("base", "base")))).alias("spans"))


def sanitise(docs: DataFrame, threshold: float = GENERALISE, remove: float = REMOVE, min_together: int = MIN_TOGETHER) -> DataFrame:
    """The documents with entities replaced by their kind, disclosing terms by [term] or, from `remove` on, by nothing."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = []
        for t, found in zip(texts, spans):
            text, parts, done = t.as_py(), [], 0
            for s in found.as_py() or ():
                if s["end"] > done:
                    label = "" if KINDS[s["kind"]] == "term" and s["disclosure"] >= remove else f"[{KINDS[s['kind']]}]"
                    parts += [text[done : max(done, s["start"])], label if s["start"] >= done else ""]
                    done = s["end"]
            cleaned.append(text if text is None else "".join(parts) + text[done:])
        return pa.array(cleaned, pa.string())

    spans = personal_data(docs, threshold, min_together).dropDuplicates([ID, TEXT_KEY]).select(ID, TEXT_KEY, F.col("spans").alias("_spans"))
    marked = match_rows(docs.withColumn(TEXT_KEY, text_key()), spans)
    return marked.withColumn(TEXT, replace(TEXT, "_spans")).drop("_spans", TEXT_KEY)


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities per kind and all marked spans of every document of the corpus."""
    found = personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(4)]
    return found.select(ID, *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


ship_with_tasks(__name__)
