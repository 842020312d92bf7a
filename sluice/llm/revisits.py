"""Resolve not-modified captures of a web archive against the full responses they stand for.

A crawler that asks again for a known page may get the answer "not modified" (304), which
has headers but no body.  The capture then means the latest earlier full response of the
same page, if the validators agree, under headers that the new answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer may update in the stored response (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Query parameters that only track where a visitor came from.
TRACKING = r"^utm_[^=]*(=|$)"
URL = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Scheme, user, fragment, a leading ``www.``, default ports, tracking parameters and
    slashes at the end go; the host is lower-case and the parameters are sorted.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL, 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, URL, 2), "/+$", "")
    parameters = F.filter(F.split(F.regexp_extract(url, URL, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.array_join(F.array_sort(parameters), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def latest_earlier(captures: DataFrame) -> DataFrame:
    """For each revisit the latest earlier response of its page: capture_id, page, at, headers, response_id.

    Pages are cut into slices of time, so that one page with a large share of all captures
    is spread over many tasks; each slice also knows the last response of earlier slices.
    """
    sliced = captures.withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)))
    response = F.when(F.col("full"), F.struct("at", "capture_id"))
    before = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = sliced.withColumn("near", F.max(response).over(before)).where("NOT full")
    slices = sliced.groupBy("page", "slice").agg(F.max(response).alias("own"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("far", F.max("own").over(earlier)).select("page", "slice", "far")
    found = F.coalesce("near", "far")
    return rows.join(slices, ["page", "slice"]).select(
        "capture_id", "page", "at", "headers", found["capture_id"].alias("response_id")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: capture_id, page, response_id, outcome, headers, body_sha256.

    ``captures`` has capture_id (unique), url, captured_at (timestamp), status, headers
    (map) and body; other columns are ignored.  Status 304 is a revisit, status 200 a full
    response, and others are left out.  Rows without id, url or time are left out as well.

    ``outcome`` is ``same`` if the entity tags agree (weak or strong) or, where one is
    missing, the last-modified dates; ``changed`` if they differ; ``unchecked`` if neither
    can be compared; ``missing`` if no earlier response is there.  Only ``same`` and
    ``unchecked`` have headers (the response's, updated by the revisit's permitted ones)
    and the response's body digest.  Of responses of one time, the largest id counts.
    """
    known = captures.where(F.col("status").isin(200, 304)).select(
        "capture_id",
        canonical_url(F.col("url")).alias("page"),
        F.unix_micros("captured_at").alias("at"),
        (F.col("status") == 200).alias("full"),
        _lower_names(F.col("headers")).alias("headers"),
        F.when(F.col("status") == 200, F.sha2(F.coalesce("body", F.lit("")), 256)).alias("body_sha256"),
    )
    known = known.where("capture_id IS NOT NULL AND page IS NOT NULL AND at IS NOT NULL")
    responses = known.where("full").select(
        F.col("capture_id").alias("response_id"), F.col("headers").alias("stored"), "body_sha256"
    )
    rows = latest_earlier(known.drop("body_sha256")).join(responses, "response_id", "left")

    def same(name: str) -> Column:
        new, old = (F.regexp_replace(F.col(side)[name], "^W/", "") for side in ("headers", "stored"))
        return new == old

    agrees = F.coalesce(same("etag"), same("last-modified"))
    outcome = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(agrees, "same")
        .when(~agrees, "changed")
        .otherwise("unchecked")
    )
    update = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(update, name))
    usable = F.col("outcome").isin("same", "unchecked")
    return rows.withColumn("outcome", outcome).select(
        "capture_id",
        "page",
        "response_id",
        "outcome",
        F.when(usable, F.map_concat(kept, update)).alias("headers"),
        F.when(usable, F.col("body_sha256")).alias("body_sha256"),
    )
