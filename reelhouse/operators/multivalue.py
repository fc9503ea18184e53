"""Multi-valued list columns to (key, value) bridge tables.

`explode_multivalue` keeps the raw tokens, as Silver stores them; the conformed
variant drops empty and repeated tokens and is what the star schema joins on.
Both are a projection plus `explode` in one stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import conformed_tokens, list_tokens
from reelhouse.layout import KEY, LIST_SEPARATOR


def explode_multivalue(df: DataFrame, key: str, column: str, name: str, sep: str = LIST_SEPARATOR) -> DataFrame:
    """One `(key, name)` row per token of `column`, tokens stripped of U+0020 spaces.

    `sep` is a regular expression. A null list gives no rows; empty and
    repeated tokens stay; a null key gives rows with a null key.
    """
    return df.select(F.col(key), F.explode(list_tokens(column, sep)).alias(name))


def conform_bridge(films: DataFrame, column: str, name: str, key: str = KEY, sep: str = LIST_SEPARATOR) -> DataFrame:
    """Distinct `(key, name)` pairs of non-empty tokens, for a frame with one row per key."""
    return films.select(F.col(key), F.explode(conformed_tokens(column, sep)).alias(name))
