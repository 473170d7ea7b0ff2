"""Web archive records: what a "not modified" revisit stood for.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Its page is that of the latest earlier full response for the same canonical
URL, provided that the validators (ETag, or else Last-Modified) agree. The
headers of the revisit then replace those of the response, except for the ones
that describe the body.

The search is an as-of join. Records are range-partitioned by URL and time, so
that even a URL with most of the records spreads over many tasks; each range
hands its latest response on to the next ranges of the same URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

# Headers that describe the stored body or one connection: a revisit never changes them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "te", "trailer", "transfer-encoding", "upgrade",
)
_NOT_MODIFIED = "server-not-modified"


def canonical_url(url: Column | str) -> Column:
    """A URL without scheme, leading ``www``, default port and fragment; the host in lower case, the path at least ``/``."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?i:https?://)?(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_extract(bare, r"^(?i:https?://)?[^/?]*(.*)$", 1)
    return F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def header(block: Column | str, name: str) -> Column:
    """The value of a header in a block of header lines, null if it is missing."""
    value = F.regexp_extract(block, rf"(?im)^{name}:[ \t]*(.*?)[ \t\r]*$", 1)
    return F.when(value != "", value)


def read_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds to each row the fields of the WARC record in its text column ``record``.

    These are ``record_id``, ``type``, ``profile``, ``url``, ``at``, ``http_status``, ``http_headers`` and ``body``.
    A part that the record lacks is null; nothing is dropped.
    """
    parts = F.split(record, "\r\n\r\n", 3)
    warc, http = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    return records.select(
        "*",
        header(warc, "WARC-Record-ID").alias("record_id"),
        header(warc, "WARC-Type").alias("type"),
        header(warc, "WARC-Profile").alias("profile"),
        header(warc, "WARC-Target-URI").alias("url"),
        F.try_to_timestamp(header(warc, "WARC-Date")).alias("at"),
        F.regexp_extract(http, r"^HTTP/[0-9.]+ ([0-9]{3})", 1).try_cast("int").alias("http_status"),
        F.regexp_replace(http, r"^HTTP/[^\r\n]*(\r\n)?", "").alias("http_headers"),
        F.get(parts, F.lit(2)).alias("body"),
    )


def _merged(stored: Column, fresh: Column) -> Column:
    """Header lines of a response after a revisit's headers have replaced those that they may."""
    lines = lambda block: F.filter(F.split(F.coalesce(block, F.lit("")), "\r\n"), lambda line: line != "")
    name = lambda line: F.lower(F.substring_index(line, ":", 1))
    new = F.filter(lines(fresh), lambda line: ~name(line).isin(*KEPT_HEADERS))
    names = F.transform(new, name)
    return F.array_join(F.concat(F.filter(lines(stored), lambda line: ~F.array_contains(names, name(line))), new), "\r\n")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each "not modified" revisit among ``records``, as ``read_records`` gives them.

    ``outcome`` is ``resolved``, ``validator_mismatch`` (``response_id`` names
    the response that was found, headers and body are null) or ``no_response``.
    Of several responses at the latest time the one with the largest id counts;
    a response at the revisit's own time is not earlier. A revisit without a
    URL or time has no response. Repeated rows with one id count once.
    """
    rows = records.select("record_id", "type", "profile", "url", "at", "http_status", "http_headers")
    full = (F.col("type") == "response") & (F.col("http_status") == 200)
    revisit = (F.col("type") == "revisit") & ((F.col("http_status") == 304) | F.col("profile").contains(_NOT_MODIFIED))
    rows = rows.filter((full | revisit) & F.col("record_id").isNotNull()).dropDuplicates(["record_id"])
    headers = F.col("http_headers")
    rows = rows.select(
        "record_id", "url", "at", F.coalesce(full, F.lit(False)).alias("full"), canonical_url("url").alias("page"), F.unix_micros("at").alias("time"),
        header(headers, "ETag").alias("etag"), header(headers, "Last-Modified").alias("modified"),
        F.when(~F.coalesce(full, F.lit(False)), headers).alias("fresh"),
    )
    placed = materialize(rows.repartitionByRange("page", "time").withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(F.col("full"), F.struct("time", "record_id", "etag", "modified"))
    earlier = Window.partitionBy("page", "part").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    latest = placed.filter("full").groupBy("page", "part").agg(F.max(F.struct("time", "record_id", "etag", "modified")).alias("latest"))
    parts = placed.select("page", "part").distinct().join(latest, ["page", "part"], "left")
    handed_on = F.max("latest").over(Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    carried = parts.select("page", "part", handed_on.alias("carried"))
    found = (
        placed.withColumn("near", F.max(response).over(earlier))
        .filter("NOT full")
        .join(carried, ["page", "part"], "left")
        .withColumn("match", F.when(F.col("time").isNotNull() & F.col("page").isNotNull(), F.coalesce("near", "carried")))
    )
    agrees = (
        F.when(F.col("etag").isNotNull() & F.col("match.etag").isNotNull(), F.col("etag") == F.col("match.etag"))
        .when(F.col("modified").isNotNull() & F.col("match.modified").isNotNull(), F.col("modified") == F.col("match.modified"))
        .otherwise(True)
    )
    outcome = F.when(F.col("match").isNull(), "no_response").when(agrees, "resolved").otherwise("validator_mismatch")
    found = found.select("record_id", "url", "at", F.col("match.record_id").alias("response_id"), outcome.alias("outcome"), "fresh")
    bodies = records.filter(full).select(F.col("record_id").alias("_id"), F.col("http_headers").alias("stored"), "body").dropDuplicates(["_id"])
    resolved = F.col("outcome") == "resolved"
    return found.join(bodies, (F.col("response_id") == F.col("_id")) & resolved, "left").select(
        "record_id", "url", "at", "outcome", "response_id", F.when(resolved, _merged(F.col("stored"), F.col("fresh"))).alias("http_headers"), "body"
    )
