"""Saving, loading and refreshing chunk indexes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from echoqa.plans import index as I
from echoqa.session import scratch_path
from echoqa.sources.tables import read_table

UTC = dt.timezone.utc


def _rows(df):
    return sorted((r.index_id, r.doc_id, r.chunk_no, r.text, r.n_tokens,
                   None if r.embedding is None else tuple(r.embedding)) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_table(spark, sf0001, "doc_pages"), read_table(spark, sf0001, "page_manifest")


def test_missing_marker_fails(spark, tables):
    path = scratch_path(spark, "idx")
    with pytest.raises(I.IndexNotFound, match="index not found"):
        I.index_load(spark, path, "qzv_api")
    # Rows without a completion marker (an interrupted save) are not an index.
    pages, man = tables
    I.index_build(pages, man, "qzv_api").withColumn("build_id", F.lit("x")).write \
        .partitionBy("index_id", "build_id").parquet(path)
    with pytest.raises(I.IndexNotFound):
        I.index_load(spark, path, "qzv_api")


def test_ids_coexist_and_replace_only_their_rows(spark, tables):
    pages, man = tables
    path = scratch_path(spark, "idx")
    api = I.index_build(pages, man, "qzv_api")
    I.index_persist(api, path, "qzv_api")
    old = pages.where(F.col("fetched_at") < F.lit(dt.datetime(2026, 4, 1, tzinfo=UTC)))
    I.index_persist(I.index_build(old, man, "qzv_guides"), path, "qzv_guides")
    guides = I.index_build(pages, man, "qzv_guides")
    I.index_persist(guides, path, "qzv_guides")
    assert _rows(I.index_load(spark, path, "qzv_api")) == _rows(api)
    assert _rows(I.index_load(spark, path, "qzv_guides")) == _rows(guides)
    I.index_persist(guides, path, "qzv_guides")
    assert _rows(I.index_load(spark, path, "qzv_guides")) == _rows(guides)


def test_refresh_equals_full_build(spark, tables):
    pages, man = tables
    cutoff = dt.datetime(2026, 4, 1, tzinfo=UTC)
    old = pages.where(F.col("fetched_at") < F.lit(cutoff))
    path = scratch_path(spark, "idx")
    I.index_persist(I.index_build(old, man, "qzv_api"), path, "qzv_api")
    for _ in range(2):
        saved = I.index_load(spark, path, "qzv_api")
        rows = I.refresh_rows(saved, I.current_pages(old), I.current_pages(pages), man, "qzv_api")
        I.index_persist(rows, path, "qzv_api")
        old = pages
    assert _rows(I.index_load(spark, path, "qzv_api")) == _rows(I.index_build(pages, man, "qzv_api"))


def test_page_scan_matches_exact_urls(spark):
    pages = spark.createDataFrame(
        [(1, "https://d/a", 200, "x"), (2, "https://d/a", 404, None), (3, "https://d/b", 200, "y"),
         (4, "HTTPS://d/c", 200, "z")],
        "page_id long, url string, http_status int, html string").withColumn(
        "fetched_at", F.current_timestamp())
    man = spark.createDataFrame(
        [("qzv_api", "https://d/a", True), ("qzv_api", "https://d/a", True),
         ("qzv_api", "https://d/b ", True), ("qzv_api", "https://d/c", True),
         ("qzv_guides", "https://d/b", True), ("qzv_api", "https://d/b", False)],
        "index_id string, url string, enabled boolean")
    got = sorted(r.page_id for r in I.page_scan(pages, man, "qzv_api").collect())
    assert got == [1, 2]
