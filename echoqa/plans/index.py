"""Documentation chunk indexes: build, save, load and refresh.

An index is a table of embedded chunks. Saved indexes live in one Parquet
dataset partitioned by ``index_id`` and ``build_id``; every save appends a
new build and then writes an empty completion marker
``_complete/index_id=<id>/build_id=<build>``. Readers take the newest marked
build of an id, so a save that dies half-way is never seen, other ids are
never touched, and no earlier file has to be deleted to replace an index.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoqa.functions.hashing import hashed_embedding
from echoqa.functions.text import html_to_text
from echoqa.operators.chunking import CHUNK_OVERLAP, CHUNK_SIZE, chunk_documents
from echoqa.session import _fs_path, path_exists, write_marker
from echoqa.sources.ingest import latest_fetch_per_url, usable_fetches

INDEX_COLUMNS = ["index_id", "doc_id", "url", "chunk_no", "text", "n_tokens", "embedding"]
INDEX_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("index_id", T.StringType()),
    T.StructField("build_id", T.StringType()),
])


class IndexNotFound(LookupError):
    """No completely saved build exists for the requested index id."""


def page_scan(doc_pages: DataFrame, manifest: DataFrame, index_id: str) -> DataFrame:
    """Every fetch of a URL listed and enabled under ``index_id`` (exact URL match), once."""
    listed = (manifest.where((F.col("index_id") == index_id) & F.col("enabled"))
              .select("url").distinct())
    return doc_pages.join(listed, "url", "left_semi").select(
        "page_id", "url", "fetched_at", "http_status", "html")


def listed_urls(manifest: DataFrame, index_id: str | None = None) -> DataFrame:
    """Distinct (index_id, url) pairs listed with enabled true."""
    m = manifest.where(F.col("enabled"))
    if index_id is not None:
        m = m.where(F.col("index_id") == index_id)
    return m.select("index_id", "url").distinct()


def current_pages(doc_pages: DataFrame) -> DataFrame:
    """The latest usable fetch of every URL."""
    return latest_fetch_per_url(usable_fetches(doc_pages))


def documents_for(pages: DataFrame, manifest: DataFrame, index_id: str | None = None) -> DataFrame:
    """Current pages of the listed URLs as ``index_id, doc_id, url, text``."""
    urls = listed_urls(manifest, index_id)
    return (urls.join(pages, "url")
            .select("index_id", F.col("page_id").alias("doc_id"), "url",
                    html_to_text(F.col("html")).alias("text")))


def embed_chunks(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                 embedder=hashed_embedding) -> DataFrame:
    """Chunk ``docs(index_id, doc_id, url, text)`` and embed every chunk."""
    chunks = chunk_documents(docs, size, overlap, keep=["index_id", "url"])
    return chunks.withColumn("embedding", embedder(F.col("text"))).select(*INDEX_COLUMNS)


def index_build(doc_pages: DataFrame, manifest: DataFrame, index_id: str | None = "qzv_api",
                size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                embedder=hashed_embedding) -> DataFrame:
    """Embedded chunks of the current pages listed under ``index_id`` (all ids when None)."""
    # Pages that no index lists go before the latest fetches are chosen, which shuffles their bodies.
    pages = doc_pages.join(listed_urls(manifest, index_id).select("url").distinct(), "url", "left_semi")
    return embed_chunks(documents_for(current_pages(pages), manifest, index_id), size, overlap, embedder)


def _marker_dir(path: str, index_id: str) -> str:
    return f"{path.rstrip('/')}/_complete/index_id={index_id}"


def latest_build(spark: SparkSession, path: str, index_id: str) -> str | None:
    """Build id of the newest completely saved build of ``index_id``, or None."""
    marker_dir = _marker_dir(path, index_id)
    if not path_exists(spark, marker_dir):
        return None
    fs, jpath = _fs_path(spark, marker_dir)
    names = [st.getPath().getName() for st in fs.listStatus(jpath)]
    builds = sorted(n.split("=", 1)[1] for n in names if n.startswith("build_id="))
    return builds[-1] if builds else None


def index_persist(index: DataFrame, path: str, index_id: str) -> str:
    """Save the rows of one index id as a new build, then mark the build complete.

    Returns the build id. Rows of other index ids, and earlier builds, are
    left as they are.
    """
    spark = index.sparkSession
    build_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = (index.where(F.col("index_id") == index_id)
            .select(*[c for c in INDEX_COLUMNS if c != "index_id"])
            .withColumn("index_id", F.lit(index_id))
            .withColumn("build_id", F.lit(build_id)))
    rows.write.mode("append").partitionBy("index_id", "build_id").parquet(path)
    write_marker(spark, f"{_marker_dir(path, index_id)}/build_id={build_id}")
    return build_id


def read_build(spark: SparkSession, path: str, index_id: str, build_id: str) -> DataFrame:
    df = spark.read.schema(INDEX_SCHEMA).parquet(path)
    return (df.where((F.col("index_id") == index_id) & (F.col("build_id") == build_id))
            .select(*INDEX_COLUMNS))


def index_load(spark: SparkSession, path: str, index_id: str = "qzv_api") -> DataFrame:
    """The newest completely saved build of ``index_id``; raises :class:`IndexNotFound`."""
    build = latest_build(spark, path, index_id)
    if build is None:
        raise IndexNotFound(f"index not found: {index_id}")
    return read_build(spark, path, index_id, build)


def index_load_or_build(spark: SparkSession, path: str, doc_pages: DataFrame,
                        manifest: DataFrame, index_id: str = "qzv_api", **build_kw) -> DataFrame:
    """Load ``index_id`` if completely saved; otherwise build, save and load it."""
    if latest_build(spark, path, index_id) is None:
        index_persist(index_build(doc_pages, manifest, index_id, **build_kw), path, index_id)
    return index_load(spark, path, index_id)


def refresh_rows(saved: DataFrame, old_pages: DataFrame, new_pages: DataFrame,
                 manifest: DataFrame, index_id: str, embedder=hashed_embedding) -> DataFrame:
    """The rows of ``index_id`` after the current pages move from ``old_pages`` to ``new_pages``.

    A URL whose current html is unchanged keeps its chunks and vectors (with
    the new page id); new and changed URLs are chunked and embedded again;
    URLs no longer listed or without a usable fetch drop out. A URL that the
    saved index doesn't hold counts as new, even if its html is old.
    """
    urls = listed_urls(manifest, index_id)
    new_cur = urls.join(new_pages, "url").select("index_id", "url", "page_id", "html")
    old_html = old_pages.select("url", F.col("html").alias("old_html"))
    held = (saved.where(F.col("index_id") == index_id).select("url").distinct()
            .withColumn("held", F.lit(True)))
    flagged = (new_cur.join(old_html, "url", "left").join(held, "url", "left").withColumn(
        "same", F.coalesce((F.col("html") == F.col("old_html")) & F.col("held"), F.lit(False))))
    kept_urls = flagged.where("same").select("url", F.col("page_id").alias("new_doc_id"))
    kept = (saved.where(F.col("index_id") == index_id).join(kept_urls, "url")
            .withColumn("doc_id", F.col("new_doc_id")).select(*INDEX_COLUMNS))
    changed = flagged.where(~F.col("same")).select(
        "index_id", F.col("page_id").alias("doc_id"), "url",
        html_to_text(F.col("html")).alias("text"))
    return kept.unionByName(embed_chunks(changed, embedder=embedder))


def chunk_index_stats(index: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per index id with enabled URLs: URLs, documents, chunks, tokens, NULL vectors."""
    urls = (listed_urls(manifest).groupBy("index_id")
            .agg(F.count("*").alias("n_urls")))
    per = index.groupBy("index_id").agg(
        F.countDistinct("doc_id").alias("n_docs"),
        F.count("*").alias("n_chunks"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("max_tokens"),
        F.count(F.when(F.col("embedding").isNull(), 1)).alias("n_null_vectors"))
    z = F.lit(0).cast("long")
    return urls.join(per, "index_id", "left").select(
        "index_id", "n_urls", F.coalesce("n_docs", z).alias("n_docs"),
        F.coalesce("n_chunks", z).alias("n_chunks"),
        F.coalesce("n_tokens", z).cast("long").alias("n_tokens"),
        F.col("max_tokens").cast("int").alias("max_tokens"),
        F.coalesce("n_null_vectors", z).alias("n_null_vectors"))


def manifest_coverage(manifest: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """Enabled (index_id, url) with no successful crawl, with fetch count and last status."""
    urls = listed_urls(manifest)
    ok = doc_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select("url")
    missing = urls.join(ok, "url", "left_anti")
    fetch_stats = doc_pages.groupBy("url").agg(
        F.count("*").alias("n_fetches"),
        F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"))
    return missing.join(fetch_stats, "url", "left").select(
        "index_id", "url", F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"),
        F.col("last.http_status").alias("last_status"))


def changed_pages(doc_pages: DataFrame, n_buckets: int = 64) -> DataFrame:
    """Usable re-crawls whose html differs from the URL's previous usable crawl.

    The predecessor of each fetch is found per (url, time range): a lag
    window inside each range, and for the first fetch of a range the last
    fetch of the URL's previous non-empty range. A URL crawled very often is
    thus spread over ``n_buckets`` tasks instead of one, and the page bodies
    only meet in a join on page ids.
    """
    from pyspark.sql import Window

    usable = usable_fetches(doc_pages).select(
        "url", "page_id", "fetched_at", F.unix_micros("fetched_at").alias("t"))
    span = usable.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if span["lo"] is None:
        return doc_pages.sparkSession.createDataFrame(
            [], "url string, page_id long, prev_page_id long, fetched_at timestamp, "
                "prev_fetched_at timestamp, len_delta long")
    width = max(1, -(-(int(span["hi"]) - int(span["lo"]) + 1) // n_buckets))
    keyed = usable.withColumn("b", F.floor((F.col("t") - F.lit(int(span["lo"]))) / width))
    order = F.struct("fetched_at", "page_id")
    inner = keyed.withColumn("prev", F.lag(F.struct("page_id", "fetched_at")).over(
        Window.partitionBy("url", "b").orderBy("fetched_at", "page_id")))
    last = keyed.groupBy("url", "b").agg(F.max(order).alias("last"))
    carry = last.select("url", "b", F.lag("last").over(
        Window.partitionBy("url").orderBy("b")).alias("carry"))
    pairs = (inner.join(carry, ["url", "b"])
             .select("url", "page_id", "fetched_at",
                     F.coalesce(F.col("prev"), F.struct(F.col("carry.page_id").alias("page_id"),
                                                        F.col("carry.fetched_at")
                                                        .alias("fetched_at"))).alias("p"))
             .where(F.col("p.page_id").isNotNull())
             .select("url", "page_id", "fetched_at", F.col("p.page_id").alias("prev_page_id"),
                     F.col("p.fetched_at").alias("prev_fetched_at")))
    bodies = doc_pages.select("page_id", "html")
    prev_bodies = doc_pages.select(F.col("page_id").alias("prev_page_id"),
                                   F.col("html").alias("prev_html"))
    return (pairs.join(bodies, "page_id").join(prev_bodies, "prev_page_id")
            .where(F.col("html") != F.col("prev_html"))
            .select("url", "page_id", "prev_page_id", "fetched_at", "prev_fetched_at",
                    (F.length("html") - F.length("prev_html")).cast("long").alias("len_delta")))
