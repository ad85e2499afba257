"""Web archive captures whose server answered "not modified".

Such a capture has no body of its own. It is joined to the latest earlier full response for the
same address, provided their validators agree, and gets that response's headers, updated by the
few that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.operators.sequence import max_before
from fieldflow.session import materialize

# Headers a 304 answer carries on behalf of the stored response (RFC 9110, section 15.4.5).
UPDATED_BY_304 = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """One spelling for an address: no scheme, user, default port, fragment or ``utm_`` tags,
    the host in lower case without ``www.``, at least ``/`` as path. Null stays null."""
    plain = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\d*\.|:(?:80|443)?$", "")
    rest = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*(.*)$", 1), r"(?<=[?&])utm_[^&]*(?:&|$)", "")
    rest = F.regexp_replace(rest, r"[?&]$", "")
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def lower_names(headers: Column) -> Column:
    """Headers with their names in lower case; of names that then coincide, the last one counts.
    Null becomes an empty map."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(pairs, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(
        F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(captures: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Every not-modified capture with the full response it stands for.

    ``captures`` has ``record_id`` (integer; rows that repeat it are one capture), ``url``, ``captured_at`` (timestamp),
    ``status``, ``headers`` (map) and ``payload_digest``. Rows with status 304 are resolved
    against earlier rows with status 200 and a digest. Returns ``record_id``, ``url_key``,
    ``captured_at``, ``outcome``, ``original_id``, ``status``, ``headers`` and
    ``payload_digest``. The outcome is ``resolved``, ``no_original``, ``changed`` (a validator
    differs: entity tag, else date of change, else digest) or ``unchecked`` (no validator on
    both sides). Only resolved rows get the original's id, status, digest and merged headers;
    others keep their own. Without an address or time there is no original. A busy address is
    split by time, so no task orders its whole history.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at",
                           "status", "headers", "payload_digest")
    full = (F.col("status") == 200) & F.col("payload_digest").isNotNull()
    moments = materialize(rows.where((full | (F.col("status") == 304)) & F.col("url_key").isNotNull()
                         & F.col("captured_at").isNotNull()) \
        .select("record_id", "url_key", F.unix_micros("captured_at").alias("at"), "status") \
        .withColumn("full", F.when(F.col("status") == 200, F.struct("at", "record_id"))))
    earlier = max_before(moments, ["url_key"], "at", "full",
                         F.expr(f"at div {bucket_seconds * 1_000_000}"), "found") \
        .where("status = 304").select("record_id", F.col("found.record_id").alias("original_id")) \
        .dropDuplicates(["record_id"])
    originals = rows.where(full).dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("original_id"), lower_names(F.col("headers")).alias("first_headers"),
        F.col("payload_digest").alias("first_digest"))
    revisits = rows.where("status = 304").dropDuplicates(["record_id"]).withColumn("headers", lower_names(F.col("headers"))) \
        .join(earlier, "record_id", "left").join(originals, "original_id", "left")

    tag = lambda headers: F.regexp_replace(F.trim(F.try_element_at(headers, F.lit("etag"))), "^W/", "")
    changed = lambda headers: F.try_element_at(headers, F.lit("last-modified"))
    agree = F.coalesce(tag(F.col("headers")) == tag(F.col("first_headers")),
                       changed(F.col("headers")) == changed(F.col("first_headers")),
                       F.col("payload_digest") == F.col("first_digest"))
    outcome = F.when(F.col("original_id").isNull(), "no_original").when(agree, "resolved") \
        .when(~agree, "changed").otherwise("unchecked")
    news = F.map_filter("headers", lambda name, _: name.isin(UPDATED_BY_304))
    olds = F.map_filter("first_headers", lambda name, _: ~F.map_contains_key(news, name))
    resolved = F.col("outcome") == "resolved"
    pick = lambda then, other: F.when(resolved, then).otherwise(other)
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome",
        F.when(resolved, F.col("original_id")).alias("original_id"),
        pick(F.lit(200), F.col("status")).cast("int").alias("status"),
        pick(F.map_concat(olds, news), F.col("headers")).alias("headers"),
        pick(F.col("first_digest"), F.col("payload_digest")).alias("payload_digest"))
