"""Toxicity scores from logistic regression trained online with FTRL-Proximal.

Features are hashed words, word pairs and skip pairs (one word left out), each present or absent.
FTRL-Proximal gives every feature its own learning rate and an L1 penalty that keeps weights at
exactly zero until evidence outweighs it. The model that remains is a few hundred weights, small
enough to travel with every task, and scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reelhouse.llm.hashing import mix, word_hashes
from reelhouse.llm.rows import ID, TEXT, in_share, sampling_hash
from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

#: log2 of the number of feature slots.
FEATURE_BITS = 22
#: The model is fitted on about this many labelled texts at most, however many there are.
MAX_TRAINING_TEXTS = 20_000
#: The sample has about this many characters at most, which bounds the task that trains the model.
MAX_TRAINING_CHARACTERS = 200_000_000
_SIZE = "_characters"
#: Texts that score at least this are toxic.
THRESHOLD = 0.7
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.1
#: Times the training sample is read.
PASSES = 4
_PAIR, _SKIP = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature slots with a weight other than zero, their weights, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text or "")
        at = np.searchsorted(self.slots, found)
        at[at == len(self.slots)] = 0
        hit = at[self.slots[at] == found] if len(self.slots) else at[:0]
        return float(1 / (1 + np.exp(-(self.bias + self.weights[np.unique(hit)].sum()))))


def features(text: str) -> np.ndarray:
    """Feature slots of a text's lower-cased words, adjacent pairs and pairs with one word between."""
    words = word_hashes(text.lower())
    pairs, skips = mix(words[:-1] * _PAIR + words[1:]), mix(words[:-2] * _SKIP + words[2:])
    return (np.concatenate((words, pairs, skips)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-Proximal over (toxic, slots) rows, row by row; slot -1 of the result is the bias."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == len(z) - 1, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for batch in list(batches) * PASSES:
        for toxic, slots in zip(batch.column(0).to_pylist(), batch.column(1)):
            at = np.append(slots.values.to_numpy(), len(z) - 1)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - toxic
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    used = np.append(np.flatnonzero(np.abs(z[:-1]) > L1), len(z) - 1)
    w = weights(used)
    used[-1] = -1
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(w, pa.float64())], ["slot", "weight"])


def training_sample(labelled: DataFrame, max_texts: int) -> DataFrame:
    """About `max_texts` of the labelled rows at most: text, toxic, and `order`, the hash that picked and orders them.

    Where texts are very long, fewer are taken, so that the sample's characters are bounded as well.
    """
    order = sampling_hash(labelled, "order").alias("order")
    size = F.col(_SIZE) if _SIZE in labelled.columns else F.length(TEXT)
    rows = labelled.filter(F.col("toxic").isin(0, 1)).select(F.coalesce(TEXT, F.lit("")).alias(TEXT), F.col("toxic").cast("int").alias("toxic"), order, size.alias(_SIZE))
    texts, characters = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(_SIZE), F.lit(0))).first()
    rows = rows.drop(_SIZE)
    return rows.filter(in_share("order", min(1.5, max_texts / max(1, texts), MAX_TRAINING_CHARACTERS / max(1, characters))))


def fit(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit on rows with a text and `toxic` (0 or 1); other labels are left out, a null text is empty.

    At most about `max_texts` rows take part, picked by a hash of id and text, so the choice does not
    depend on row order and copies are thinned too. Features are extracted in parallel; the online
    passes run in one task over this bounded sample. Without any labelled row every text scores 0.5.
    """
    sample = training_sample(labelled, max_texts)

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(features(t.as_py())) for t in texts], pa.list_(pa.int32()))

    trained = (
        sample.select("toxic", slots(TEXT).alias("slots"), "order")
        .repartition(1)
        .sortWithinPartitions("order")
        .select("toxic", "slots")
        .mapInArrow(_train, "slot int, weight double")
        .toPandas()
        .sort_values("slot")
    )
    bias = trained["slot"] == -1
    return ToxicityModel(trained["slot"][~bias].to_numpy(np.int32), trained["weight"][~bias].to_numpy(), float(trained["weight"][bias].sum()))


def toxicity(model: ToxicityModel, text: str = TEXT) -> Column:
    """Probability that a text is toxic, from 0 to 1; null and empty texts get the bias alone."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxic label; documents without one are left out."""
    # Lengths are taken before the join, so that adding them up moves no texts.
    return docs.select(ID, TEXT, F.length(TEXT).alias(_SIZE)).join(labels.filter(F.col("toxic").isNotNull()).select(ID, "toxic"), ID)


def held_out(doc_id: str = ID) -> Column:
    """A third of the ids, kept away from training to measure the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`, all columns."""
    return docs.filter(toxicity(model) < threshold)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model that never saw the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(labelled_texts(docs, read_table(spark, data_dir, "labels")).filter(~held_out()))
    scored = docs.select(ID, held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


ship_with_tasks(__name__)
