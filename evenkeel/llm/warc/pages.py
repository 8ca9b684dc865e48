"""Conversion between web pages and WARC records, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    try_element_at,
    unhex,
    when,
)

from evenkeel.llm.common.frames import text_or_empty
from evenkeel.llm.warc.source import read_warc
from evenkeel.operators.joins import salted_join
from evenkeel.storage.scratch import materialize

PAGE_ID_HEADER = "WARC-Page-ID"

# The WARC 1.1 profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def build_page_records(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one record per row of ``pages`` for ``write_warc``, with the full UTF-8 HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is the ``response``, and
    the others are ``revisit`` records that refer to it and have no payload. Null IDs sort first, and the URL breaks
    ties; rows with the same ID, URL and HTML produce duplicate records. Null HTML is treated as empty, and a null URL
    becomes ``about:blank``. Other columns are ignored, and empty input gives no records.
    """
    url = coalesce(col(url_col).cast("string"), lit("about:blank"))
    page = struct(col(id_col).alias("id"), url.alias("url"))
    payloads = pages.select(
        page.alias("page"), text_or_empty(html_col).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn(
        "content", coalesce(unhex(sha2("payload", 256)), lit(b""))
    )
    digest_index = materialize(payloads.select("content", "page"))
    originals = digest_index.groupBy("content").agg(F.max("page").alias("original"))
    joined = salted_join(payloads, originals, ["content"], like=digest_index)

    payload_size = octet_length("payload")
    is_revisit = (payload_size >= min_revisit_bytes) & (col("page") != col("original"))
    other_headers = {
        PAGE_ID_HEADER: col("page.id").cast("string"),
        "WARC-Profile": when(is_revisit, lit(_IDENTICAL_PAYLOAD_PROFILE)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
    }
    return joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page").alias("record_id"),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        col("page.url").alias("target_uri"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(other_headers)), array(*other_headers.values())).alias(
            "other_headers"
        ),
        concat(lit(_HTTP_HEADER_PREFIX), payload_size.cast("string")).alias(
            "http_head"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_pages(
    spark: SparkSession, path: str, content: Column | None = None
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``content`` and ``refers_to``.

    A revisit takes ``content`` from its original response, and ``refers_to`` is that page's ID; both are null if the
    response is not in these archives.

    Args:
        content: an expression over ``payload`` to return instead of the raw payload. It is applied before any shuffle.
    """
    page_id = try_element_at("other_headers", lit(PAGE_ID_HEADER.lower())).try_cast(
        "long"
    )
    page_cols = [
        page_id.alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]
    content = col("payload") if content is None else content
    responses = read_warc(spark, path, "record_type = 'response'")
    responses = materialize(
        responses.select(*page_cols, content.alias("content"), "record_id")
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = materialize(
        revisits.select(*page_cols, col("refers_to").alias("record_id"))
    )

    originals = responses.selectExpr(
        "record_id", "content", "page_id as refers_to"
    ).dropDuplicates(["record_id"])
    resolved = salted_join(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _record_id(page_col: str) -> Column:
    """Derive a deterministic UUIDv8 from the page and its content hash, so task retries produce the same ID."""
    digest = sha2(to_json(struct(col(page_col).alias("page"), "content")), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
