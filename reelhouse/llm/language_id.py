"""Language identification in two steps: family first, then the language within it.

Languages of one family share most of their letters and endings, so a single classifier spends its
weights on the easy distinctions. Here linear support vector machines first choose the family, then
one machine per pair of its languages votes for the language. All work on the same letter n-gram
counts of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.rows import ID, TEXT, in_share, sampling_hash
from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

#: ISO 639-1 codes by language family. A language not listed here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne pa sa si ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

FEATURES = 2048
#: The machines are fitted on about this many labelled texts at most, spread evenly over the languages.
MAX_TRAINING_TEXTS = 8_000
PENALTY, PASSES = 1e-4, 6
UNKNOWN = "und"
_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])


def letter_grams(text: str) -> np.ndarray:
    """Unit vector of the text's hashed one- to three-byte letter runs; zero for a text without letters."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    letters = np.where(_LETTER[raw], raw, 32)
    letters = np.concatenate(([32], letters[(letters != 32) | np.concatenate(([False], letters[:-1] != 32))], [32])).astype(np.uint32)
    pairs = letters[:-1] << 8 | letters[1:]
    threes = pairs[:-1] << 8 | letters[2:]
    slots = np.concatenate(((pairs * np.uint32(0x9E3779B1)) >> 22, (threes * np.uint32(0x85EBCA6B)) >> 22 | 1024))
    counts = np.sqrt(np.bincount(slots, minlength=FEATURES)[:FEATURES]).astype(np.float32)
    return counts / max(1e-9, float(np.linalg.norm(counts)))


def separate(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear support vector machine, by averaged stochastic sub-gradient steps."""
    y, w, mean, step = np.where(positive, 1.0, -1.0), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    for turn in range(PASSES):
        for i in np.random.default_rng(turn).permutation(len(x)):
            step += 1
            rate = 1 / (PENALTY * (step + 1 / PENALTY))
            wrong = y[i] * (x[i] @ w) < 1
            w *= 1 - rate * PENALTY
            if wrong:
                w += rate * y[i] * x[i]
            mean += (w - mean) / step
    return mean


class LanguageModel:
    """One machine per family against the others, and one per pair of languages within a family."""

    def __init__(self, vectors: np.ndarray, languages: np.ndarray):
        vectors = np.column_stack((vectors, np.full(len(vectors), 0.2)))  # the last weight is the bias
        family = np.array([FAMILY_OF.get(c, c) for c in languages])
        self.families = sorted(set(family))
        self.members = {f: sorted(set(languages[family == f])) for f in self.families}
        self.to_family = np.array([separate(vectors, family == f) for f in self.families]) if len(self.families) > 1 else None
        self.to_language = {}
        for f in self.families:
            for a, b in combinations(self.members[f], 2):
                both = np.isin(languages, (a, b))
                self.to_language[a, b] = separate(vectors[both], languages[both] == a)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        if not self.families:
            return UNKNOWN, 0.0
        x, sure, family = np.append(letter_grams(text), 0.2), 1.0, self.families[0]
        if self.to_family is not None:
            margins = self.to_family @ x
            chance = np.exp(4 * (margins - margins.max()))
            family, sure = self.families[int(margins.argmax())], float(1 / chance.sum())
        members = self.members[family]
        votes = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            chance = float(1 / (1 + np.exp(-4 * (self.to_language[a, b] @ x))))
            votes[a] += chance
            votes[b] += 1 - chance
        best = max(members, key=lambda m: (votes[m], m))
        return best, sure * (votes[best] / (len(members) - 1) if len(members) > 1 else 1.0)


def fit(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Fit on rows with `text` and `lang`; rows without a language or a letter are left out.

    At most about `max_texts` rows take part, as many of each language as there are up to an equal
    share, picked by a hash of id and text. Without any such row every text is undetermined.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & has_letter()).select(TEXT, "lang", sampling_hash(labelled, "sample").alias("pick"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, FEATURES)), np.array([], str))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.5, max_texts / len(counts) / n))])
    sample = rows.filter(in_share("pick", share[F.col("lang")])).select(TEXT, "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letter_grams(t.as_py()).astype(np.float16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["lang", "vector"])

    found = sample.mapInArrow(vectors, "lang string, vector binary").toArrow().sort_by([("lang", "ascending"), ("vector", "ascending")])
    grams = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return LanguageModel(grams.astype(np.float32), np.array(found["lang"].to_pylist()))


def has_letter(text: str = TEXT) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language(model: LanguageModel, text: str = TEXT) -> Column:
    """Struct of the predicted language and its score; `und` and 0 for a null text or one without letters."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), predict(F.col(text))).otherwise(unknown)


def held_out(doc_id: str = ID) -> Column:
    """A quarter of the ids, kept away from training to measure the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select(ID, held_out().alias("held_out"), language(fit(docs.filter(~held_out()))).alias("found"))
    return found.select(ID, "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


ship_with_tasks(__name__)
