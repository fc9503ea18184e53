"""Library jobs against their SQL statements (DuckDB) on the sample tables, clean and odd."""

import pytest

from oracle import assert_same
from reelhouse.plans import catalogue, incremental, pipeline, reports, star

CASES = {
    "dedupe_films": (reports.dedupe_films, reports.FILM_SET_QUERY_SQL),
    "agg_by_year": (reports.agg_by_year, reports.FILMS_PER_YEAR_SQL),
    "agg_by_genre": (reports.agg_by_genre, reports.FILMS_PER_GENRE_SQL),
    "agg_by_country": (reports.agg_by_country, reports.FILMS_PER_COUNTRY_SQL),
    "trend_by_genre": (reports.trend_by_genre, reports.GENRE_TREND_SQL),
    "trend_by_studio": (reports.trend_by_studio, reports.STUDIO_TREND_SQL),
    "agg_by_original_language": (reports.agg_by_original_language, reports.FILMS_PER_LANGUAGE_SQL),
    "film_profitability": (reports.film_profitability, reports.FILM_PROFIT_SQL),
    "top_rated": (reports.top_rated, reports.TOP_RATED_SQL),
    "top_popular": (reports.top_popular, reports.TOP_POPULAR_SQL),
    "genre_year_rollup": (reports.genre_year_rollup, reports.GENRE_YEAR_ROLLUP_SQL),
    "studio_rank_by_year": (reports.studio_rank_by_year, reports.STUDIO_RANK_SQL),
    "collection_summary": (reports.collection_summary, reports.COLLECTION_SUMMARY_SQL),
    "language_code_audit": (reports.language_code_audit, reports.LANGUAGE_CODE_AUDIT_SQL),
    "redelivery_changes": (reports.redelivery_changes, reports.REDELIVERY_CHANGES_SQL),
    "cast_columns": (pipeline.cast_columns_job, catalogue.TYPED_RECORDS_SQL),
    "filter_required": (pipeline.filter_required_job, pipeline.TITLED_RECORDS_SQL),
    "prune_columns": (pipeline.prune_columns_job, pipeline.PRUNED_RECORDS_SQL),
    "find_suspect_rows": (pipeline.find_suspect_rows_job, pipeline.SUSPECT_ROWS_SQL),
    "explode_multivalue": (pipeline.explode_keywords, pipeline.KEYWORD_TOKENS_SQL),
    "quarantine_bad_rows": (pipeline.quarantine_bad_rows, pipeline.QUARANTINE_SQL),
    "silver_load": (pipeline.silver_load, pipeline.SILVER_ROWS_SQL),
    "bridge_genre": (pipeline.bridge_genre, pipeline.GENRE_BRIDGE_SQL),
    "bridge_company": (pipeline.bridge_company, pipeline.COMPANY_BRIDGE_SQL),
    "bridge_country": (pipeline.bridge_country, pipeline.COUNTRY_BRIDGE_SQL),
    "bridge_language": (pipeline.bridge_language, pipeline.LANGUAGE_BRIDGE_SQL),
    "rated_gold_films": (pipeline.rated_gold_films, pipeline.RATED_GOLD_SQL),
    "row_counts": (pipeline.row_counts, pipeline.LAYER_ROW_COUNTS_SQL),
    "table_save_roundtrip": (pipeline.table_save_roundtrip, pipeline.SILVER_ROWS_SQL),
    "compact_table": (pipeline.compact_table, pipeline.SILVER_ROWS_SQL),
    "cluster_table": (pipeline.cluster_table, pipeline.SILVER_ROWS_SQL),
    "zorder_multi_column": (pipeline.zorder_multi_column, pipeline.SILVER_ROWS_SQL),
    "landing_file_audit": (incremental.landing_file_audit, incremental.LANDING_AUDIT_SQL),
    "late_file_report": (incremental.late_file_report, incremental.LATE_FILES_SQL),
    "merge_upsert_latest": (incremental.merge_upsert_latest, incremental.LATEST_STATE_SQL),
    "duplicate_film_groups": (incremental.duplicate_film_groups, incremental.DUPLICATE_GROUPS_SQL),
    "daily_incremental_load": (incremental.daily_incremental_load, incremental.DAILY_LOADS_SQL),
    "daily_load_report": (incremental.daily_load_report, incremental.DAILY_LOAD_COUNTS_SQL),
    "bridge_orphans": (pipeline.bridge_orphans, pipeline.BRIDGE_ORPHANS_SQL),
    "dashboard_cube": (reports.dashboard_cube, reports.DASHBOARD_CUBE_SQL),
    "frequent_collaborators": (reports.frequent_collaborators, reports.COLLABORATORS_SQL),
    "film_history": (reports.film_history, reports.FILM_HISTORY_SQL),
    "merge_duplicate_films": (incremental.merge_duplicate_films, incremental.MERGED_FILMS_SQL),
    "load_reconciliation": (incremental.load_reconciliation, incremental.RECONCILIATION_SQL),
    "table_save_modes": (pipeline.table_save_modes, pipeline.SAVE_MODES_SQL),
    "conform_bridges": (star.conform_bridges, star.CONFORMED_GENRES_SQL),
    "genre_profitability": (star.genre_profitability, star.GENRE_PROFIT_SQL),
    "star_schema_build": (star.star_schema_build, star.STAR_ROW_COUNTS_SQL),
    "star_integrity_check": (star.star_integrity_check, star.STAR_INTEGRITY_SQL),
}
CASES.update({name: (getattr(star, name), sql) for name, sql in star.STAR_TABLE_SQL.items()})

FAST = ["dedupe_films", "agg_by_genre", "trend_by_studio", "top_rated", "genre_year_rollup", "cast_columns", "quarantine_bad_rows",
        "silver_load", "landing_file_audit", "merge_upsert_latest", "duplicate_film_groups", "redelivery_changes", "fact_films", "dim_film",
        "dashboard_cube", "frequent_collaborators", "film_history", "merge_duplicate_films", "load_reconciliation"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", FAST)
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
