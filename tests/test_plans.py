"""Plan checks: filters reach the scan, columns are pruned, no Python on the row path, no pair joins."""

import os

from reelhouse.operators import reports as report_ops
from reelhouse.plans import reports
from reelhouse.sources.tables import TableStore
from reelhouse.plans.catalogue import film_set
from reelhouse.operators import star
from reelhouse.sources.landing import load_landing


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_filter_pushed_to_scan(spark, sf001):
    text = plan(load_landing(spark, sf001))
    assert "PushedFilters: [IsNotNull(src_file), Not(StringContains(src_file,/)), StringEndsWith(src_file,.csv)" in text


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in [reports.agg_by_genre(spark, sf001), reports.trend_by_studio(spark, sf001), star.fact_films(film_set(spark, sf001))]:
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_reports_on_a_stored_film_set_read_only_needed_columns(spark, sf001, workdir):
    store = TableStore.create(spark, os.path.join(workdir, "wh"))
    store.save(film_set(spark, sf001), "silver.film_set")
    text = plan(report_ops.agg_by_year(store.read("silver.film_set")))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<id:string,vote_average:double,release_date:date>"


def test_film_set_aggregates_once_per_id_without_a_window(spark, sf001):
    text = plan(film_set(spark, sf001))
    assert "Window" not in text
    assert "min_by" in text


def test_year_report_from_landing_reads_only_its_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan(reports.agg_by_year(spark, sf001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == (
        "struct<id:string,title:string,vote_average:string,vote_count:string,release_date:string,"
        "revenue:string,budget:string,popularity:string,src_file:string>"
    )
