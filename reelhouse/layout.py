"""The film catalogue's column layout and cleaning configuration.

Every job in the package is generic over column names; this module is the one
place that says how the film pipeline configures them.
"""

from __future__ import annotations

# Column names of a landing CSV export, in the order of the full catalogue export.
RAW_COLUMNS = (
    "id",
    "title",
    "vote_average",
    "vote_count",
    "status",
    "release_date",
    "revenue",
    "runtime",
    "adult",
    "backdrop_path",
    "budget",
    "homepage",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "tagline",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "keywords",
    "actors",
    "directors",
    "writers",
    "collection_name",
)

# Name of the column that carries the landing file a record came from.
SOURCE_FILE = "src_file"

# The merge key of the film tables.
KEY = "id"

# Columns that must be present for a record to be loaded into Silver.
REQUIRED = ("title",)

# Target types of the typed columns; every other column stays text.
TYPED_COLUMNS = {
    "vote_average": "double",
    "release_date": "date",
    "vote_count": "int",
    "revenue": "bigint",
    "runtime": "int",
    "budget": "int",
    "adult": "boolean",
    "popularity": "double",
}

# Order in which a quarantined row's failing column is reported.
VALIDATION_ORDER = (
    "vote_average",
    "vote_count",
    "release_date",
    "revenue",
    "runtime",
    "budget",
    "adult",
    "popularity",
)

# Columns removed from the Silver film table (lists become bridges; the rest stay in Bronze only).
SILVER_DROPPED = (
    "backdrop_path",
    "tagline",
    "homepage",
    "imdb_id",
    "poster_path",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "keywords",
)

# Multi-valued list columns stored as (id, value) bridges: (source column, value name, table name).
BRIDGES = (
    ("genres", "genre", "genre"),
    ("production_companies", "production_company", "production_company"),
    ("production_countries", "production_country", "production_country"),
    ("spoken_languages", "spoken_language", "spoken_language"),
)

# Separator of the multi-valued list columns.
LIST_SEPARATOR = ","

# Gold files are laid out by this column so that date filters skip files.
GOLD_CLUSTER_COLUMNS = ("release_date",)

# Narrow columns hashed to split one heavy layout value over several files.
SPREAD_COLUMNS = ("id", "src_file")

# Credited-people columns and the role each one stands for.
CASTING_ROLES = (("actors", "actor"), ("directors", "director"), ("writers", "writer"))

SILVER_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in SILVER_DROPPED) + (SOURCE_FILE,)
