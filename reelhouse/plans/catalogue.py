"""The two record sets every report starts from.

* Landing records: all-text rows of the eligible landing files (`landing_records`).
* Film set: one typed row per film id, the first delivery of each titled,
  keyed record (`film_set`). Reports, the star schema and the approximate
  sketches all read this set.

Each has an equivalent SQL text (`LANDING_RECORDS_SQL`, `FILM_SET_SQL`) that
states the same set for DuckDB over the same tables; the test suite compares
the two engines' results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.layout import KEY, RAW_COLUMNS, SOURCE_FILE, TYPED_COLUMNS
from reelhouse.operators.clean import cast_columns, filter_required
from reelhouse.operators.deliveries import first_delivery, tied_keys
from reelhouse.session import shared_dir
from reelhouse.sources.landing import load_landing

RECORD_COLUMNS = RAW_COLUMNS + (SOURCE_FILE,)


def typed_records(records: DataFrame) -> DataFrame:
    """Landing records with the typed columns parsed (unparseable text becomes null)."""
    return cast_columns(records, TYPED_COLUMNS, on_error="null")


# Columns the first-delivery pick always needs besides the arrival time.
PICK_COLUMNS = (KEY, SOURCE_FILE, "vote_count", "popularity")


def film_set_columns(columns=None) -> tuple[str, ...]:
    """Record columns of a film set narrowed to `columns` (plus the pick columns), in table order."""
    if columns is None:
        return RECORD_COLUMNS
    wanted = set(columns) | set(PICK_COLUMNS)
    return tuple(c for c in RECORD_COLUMNS if c in wanted)


def film_set_from(records_with_arrival: DataFrame, columns=None) -> DataFrame:
    """First delivery per id of the titled, keyed records, typed.

    With `columns`, only those (and the pick columns) are read and carried
    through the per-id aggregation, so a report that needs a few columns
    scans and shuffles only those. Ids whose rows the pick columns cannot tell
    apart are looked for first; for these few, if any, all columns are read to
    break the tie, so every report sees the same row of a film.
    """
    titled = filter_required(records_with_arrival, ("title", KEY))
    cols = list(film_set_columns(columns))
    narrow = typed_records(titled.select(*cols, "arrived_at"))
    if columns is None:
        return first_delivery(narrow, columns=cols)
    shared_dir(titled.sparkSession)
    tied = tied_keys(narrow, PICK_COLUMNS, cols).checkpoint()
    if tied.isEmpty():
        return first_delivery(narrow, columns=cols)
    whole = typed_records(titled.join(tied, KEY, "left_semi").select(*RECORD_COLUMNS, "arrived_at"))
    return first_delivery(narrow.join(tied, KEY, "left_anti"), columns=cols).unionByName(first_delivery(whole, columns=cols))


def film_set(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The film set of the landing tables in `data_dir` (optionally narrowed to `columns`)."""
    return film_set_from(load_landing(spark, data_dir, with_arrival=True), columns)


# ---------------------------------------------------------------------------
# The same sets in SQL (DuckDB dialect), over views film_rows, landing_files
# and language_codes. Parsing follows the rules of reelhouse.functions.parsing.

def sql_parse(column: str, type_name: str) -> str:
    t = f"trim({column}, ' ')"
    if type_name == "double":
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"
    if type_name in ("int", "bigint"):
        target = "INTEGER" if type_name == "int" else "BIGINT"
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {target}) END"
    if type_name == "date":
        return (
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN make_date(CAST({t} AS INTEGER), 1, 1) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST({t} AS DATE) END"
        )
    if type_name == "boolean":
        return f"CASE lower({t}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"
    raise ValueError(type_name)


def _typed_select(alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    parts = []
    for c in RECORD_COLUMNS:
        if c in TYPED_COLUMNS:
            parts.append(f"{sql_parse(prefix + c, TYPED_COLUMNS[c])} AS {c}")
        else:
            parts.append(prefix + c)
    return ", ".join(parts)


LANDING_RECORDS_SQL = (
    "SELECT r.* FROM film_rows r WHERE r.src_file IN "
    "(SELECT file_path FROM landing_files WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.csv')"
)

TYPED_RECORDS_SQL = f"SELECT {_typed_select('e')} FROM ({LANDING_RECORDS_SQL}) e"

def tie_break_sql(alias: str, descending: bool = False, columns=None) -> str:
    """The remaining record columns as ORDER BY terms, nulls lowest (as in a Spark struct)."""
    used = set(PICK_COLUMNS)
    term = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    return ", ".join(f"{alias}.{c} {term}" for c in film_set_columns(columns) if c not in used)


def film_set_sql(columns=None) -> str:
    """The film set (optionally narrowed to `columns`) as SQL, with the same pick; ties are broken on all columns."""
    cols = ", ".join(film_set_columns(columns))
    return (
        f"SELECT {cols} FROM ("
        f"SELECT t.*, l.arrived_at, row_number() OVER (PARTITION BY t.id ORDER BY l.arrived_at, t.src_file, "
        f"t.vote_count ASC NULLS LAST, t.popularity ASC NULLS LAST, {tie_break_sql('t')}) AS rn "
        f"FROM ({TYPED_RECORDS_SQL}) t JOIN landing_files l ON l.file_path = t.src_file "
        f"WHERE t.title IS NOT NULL AND t.id IS NOT NULL) WHERE rn = 1"
    )


FILM_SET_SQL = film_set_sql()


def with_sets(body: str, columns=None) -> str:
    """Prefix a query body with CTEs `e` (landing records), `typed` and `f` (film set, maybe narrowed)."""
    return f"WITH e AS ({LANDING_RECORDS_SQL}), typed AS ({TYPED_RECORDS_SQL}), f AS ({film_set_sql(columns)})\n{body}"


def conformed_sql(source: str, column: str, name: str) -> str:
    """Distinct (id, token) pairs of non-empty stripped tokens of `column` in relation `source`."""
    return (
        f"SELECT DISTINCT id, trim(tok, ' ') AS {name} FROM "
        f"(SELECT id, unnest(string_split({column}, ',')) AS tok FROM {source}) WHERE trim(tok, ' ') <> ''"
    )
