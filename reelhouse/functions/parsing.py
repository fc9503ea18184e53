"""Strict text-to-value parsers, as JVM-side column expressions.

Spark's own casts are lenient in ways that would let junk through (`'7.5d'` is a
double, `'yes'` a boolean, `'2010-07-15 junk'` a date). The catalogue's rules are
narrower, so every parser first checks the text's shape with a regular
expression and only then calls `try_cast`, which also maps out-of-range values
to null. Surrounding U+0020 spaces are ignored; any other text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for each kind of value (applied after stripping U+0020 spaces);
# `\z` anchors at the very end, so a trailing line break does not slip through.
DOUBLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2})?\z"
BOOLEAN_PATTERN = r"^(?i)(true|false)\z"

_PATTERNS = {
    "double": DOUBLE_PATTERN,
    "float": DOUBLE_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "smallint": INTEGER_PATTERN,
    "tinyint": INTEGER_PATTERN,
    "date": DATE_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_value(c: Column | str, type_name: str) -> Column:
    """Parse text into `type_name`; null when the text does not have an accepted shape.

    A date is `yyyy-m-d` naming a real calendar day, or a bare four-digit year
    meaning January 1 of it. Integers must fit their type.
    """
    pattern = _PATTERNS.get(type_name)
    text = F.trim(_as_column(c))
    if pattern is None:
        return text.try_cast(type_name)
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def unparseable(c: Column | str, type_name: str) -> Column:
    """True when the text is non-empty after trimming spaces yet does not parse."""
    text = F.trim(_as_column(c))
    return (text != "") & parse_value(c, type_name).isNull()
