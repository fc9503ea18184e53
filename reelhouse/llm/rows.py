"""Identity of corpus rows: joins of decisions back to the documents they were made for.

Document ids are unique in a clean corpus. Where an id repeats with different texts, the rows are
still different documents, so a row is identified by its id and a hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir

ID = "doc_id"
TEXT = "text"
TEXT_KEY = "_text_key"
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]"


def text_key(text: str = TEXT) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def sampling_hash(rows: DataFrame, salt: str) -> Column:
    """Hash to sample rows by, of the id (where there is one) and the text, so copies of a text are thinned like all rows."""
    return F.xxhash64(*[c for c in (ID, TEXT) if c in rows.columns], F.lit(salt))


def in_share(hashed: str, share: float | Column) -> Column:
    """Whether a 64-bit hash lies in the given share of all hashes, however small the share is."""
    return F.col(hashed) / F.lit(2.0**64) + 0.5 < share


def keyed(docs: DataFrame) -> DataFrame:
    """The id, text and text key of each document; null texts become empty, other columns are left out."""
    return docs.select(ID, F.coalesce(TEXT, F.lit("")).alias(TEXT), text_key().alias(TEXT_KEY))


def match_rows(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on row identity (id and text key); a null id equals a null id, the right side's keys are left out."""
    renamed = right.withColumnsRenamed({ID: "_right_id", TEXT_KEY: "_right_key"})
    found = left.join(renamed, F.col(ID).eqNullSafe(F.col("_right_id")) & (F.col(TEXT_KEY) == F.col("_right_key")), how)
    return found.drop("_right_id", "_right_key")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so later steps neither recompute nor lose them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose (id, text key) is in `kept`, all columns; rows repeated in full identity stay once.

    A null id is told apart by a column of its own. The join and the removal of repeats then have the
    same keys, none of them null, and share one shuffle of the texts.
    """
    identity = {"_no_id": F.col(ID).isNull(), "_known_id": F.coalesce(ID, F.lit(0)), TEXT_KEY: F.col(TEXT_KEY)}
    marked = docs.withColumn(TEXT_KEY, text_key()).withColumns(identity)
    found = marked.join(kept.select(ID, TEXT_KEY).withColumns(identity).select(*identity), [*identity], "left_semi")
    return found.dropDuplicates([*identity]).drop(*identity)
