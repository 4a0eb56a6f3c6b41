"""Resolve "not modified" revisit records in a web crawl to their original payloads.

When a server returns 304, a crawler stores only the new headers. The payload comes from the latest
earlier full response for the same URL, provided that their validators match, and the new headers are
merged into the stored ones (RFC 9111, sections 3.2 and 4.3.4).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattfold.llm.scratch import ScratchTables
from wattfold.llm.validators import (
    EMPTY_DIGESTS,
    canonical_digest,
    canonical_tag,
    canonical_time,
)
from wattfold.operators.joins import join_skewed

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
DEFAULT_PORT = r"^(http://.*):80$|^(https://.*):443$"
ESCAPE = r"%\p{XDigit}{2}"
# Characters that mean the same whether or not they are percent-encoded.
UNRESERVED = "[A-Za-z0-9._~-]"
# Query parameters that track the traffic source and do not affect the content.
TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored body.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    Following RFC 3986, section 6.2, this lowercases the scheme and host, decodes unreserved characters,
    uppercases other percent escapes, resolves ``.`` and ``..``, and replaces an empty path with a slash. It also
    removes credentials, default ports, fragments and tracking parameters, and sorts the remaining parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(F.lower(F.concat(scheme, host)), DEFAULT_PORT, "$1$2")
    params = F.split(_normalize_percent_encoding(query), "&")
    clean_query = F.array_join(
        F.sort_array(
            F.filter(params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER))
        ),
        "&",
    )
    base_url = F.concat(origin, _remove_dot_segments(_normalize_percent_encoding(path)))
    return F.when(
        host != "", F.concat_ws("?", base_url, F.nullif(clean_query, F.lit("")))
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`wattfold.llm.warc.parse_archives`.

    Columns: the revisit's ``record_id``, ``url``, ``canonical_url`` and ``fetched_at``; the ``response_id`` and
    ``response_fetched_at`` of the latest strictly earlier, untruncated response with status 200; the merged
    ``headers`` and the ``payload``, both null unless the revisit was resolved; and one of these as ``outcome``:

    - ``resolved``: the strongest shared validator matches after normalization, or neither record has any.
      In order of precedence, the validators are the payload digest (unless it is that of the revisit's own empty
      body), ETag, Last-Modified, and the record or date that the revisit refers to.
    - ``validator_mismatch``: that validator differs, so the crawl lacks the version that the server confirmed.
    - ``unverifiable``: validators are present, but none is shared by both records.
    - ``no_earlier_response``, or ``invalid`` for a revisit without a valid URL or timestamp.

    Ties between responses with the same timestamp go to the highest id. Duplicate revisits are preserved, null
    headers are treated as empty, extra columns are ignored, and empty input returns no rows. Payloads are
    never truncated and are shuffled only once, after matching. Skewed keys (a URL or response with
    very many revisits) are spread across tasks.
    """
    scratch = ScratchTables(records_df.sparkSession)
    record_type = F.col("record_type")
    status = F.col("status")
    is_full_response = (
        (record_type == "response")
        & (status == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    is_not_modified = (record_type == "revisit") & F.coalesce(
        F.col("profile").contains(NOT_MODIFIED_PROFILE), status == 304
    )
    headers = F.coalesce(
        "headers", F.array().cast(records_df.schema["headers"].dataType)
    )
    events_df = scratch.store(
        records_df.where(is_full_response | is_not_modified).select(
            canonical_url("url").alias("canonical_url"),
            "fetched_at",
            (record_type == "response").alias("is_response"),
            "record_id",
            F.monotonically_increasing_id().alias("row"),
            "url",
            _canonical_payload_digest().alias("payload_digest"),
            F.coalesce(F.get(_get_header_values(headers, "etag"), 0), "etag").alias(
                "etag"
            ),
            F.coalesce(
                F.get(_get_header_values(headers, "last-modified"), 0), "last_modified"
            ).alias("last_modified"),
            "refers_to",
            "refers_to_date",
            headers.alias("headers"),
            "payload",
        )
    )
    is_valid = F.col("canonical_url").isNotNull() & F.col("fetched_at").isNotNull()
    timeline_df = events_df.drop("payload").where(is_valid | ~F.col("is_response"))
    outcome = (
        F.when(~is_valid, "invalid")
        .when(F.isnull("response"), "no_earlier_response")
        .otherwise(_validation_status())
    )
    is_resolved = F.col("outcome") == "resolved"
    revisits_df = (
        _with_latest_response(timeline_df, scratch)
        .where(~F.col("is_response"))
        .withColumn("outcome", outcome)
    )
    revisits_df = scratch.store(
        revisits_df.select(
            "record_id",
            "url",
            "canonical_url",
            "fetched_at",
            "outcome",
            F.col("response.record_id").alias("response_id"),
            F.col("response.fetched_at").alias("response_fetched_at"),
            F.when(
                is_resolved, merge_headers(F.col("response.headers"), F.col("headers"))
            ).alias("headers"),
            F.col("response.row").alias("row"),
        )
    )
    payloads_df = events_df.where("is_response").select("row", "payload")
    resolved_df = join_skewed(
        revisits_df.where(is_resolved), payloads_df, ["row"], small=False
    )
    return resolved_df.unionByName(
        revisits_df.where(~is_resolved), allowMissingColumns=True
    ).drop("row")


def merge_headers(stored: Column, updates: Column) -> Column:
    """Return the stored headers that are not replaced, followed by the allowed updates, preserving order."""
    connection = F.array_join(_get_header_values(updates, "connection"), ",")
    protected_names = F.concat(
        F.lit(list(PROTECTED_HEADERS)), F.split(F.lower(connection), r"\s*,\s*")
    )
    allowed_names = F.array_except(
        F.transform(updates, lambda header: F.lower(header["name"])), protected_names
    )

    def is_updated(header: Column) -> Column:
        return F.coalesce(
            F.array_contains(allowed_names, F.lower(header["name"])), F.lit(False)
        )

    return F.concat(
        F.filter(stored, lambda header: ~is_updated(header)),
        F.filter(updates, is_updated),
    )


def _with_latest_response(timeline_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add ``response``, the latest response for the same URL up to each event (an as-of join).

    The timeline is range-partitioned, so a URL with a long history spans many tasks. An event with no
    preceding response in its own partition falls back to the latest one from earlier partitions.
    """
    # Revisits sort before responses with the same timestamp, so only strictly earlier responses match.
    sort_cols = ["canonical_url", "fetched_at", "is_response", "record_id", "row"]
    # Range bounds are sampled, so materialize once to give both uses below the same partitioning.
    ranged_df = scratch.store(
        timeline_df.repartitionByRange(*sort_cols).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    response = F.when(
        F.col("is_response"),
        F.struct(*sort_cols, "payload_digest", "etag", "last_modified", "headers"),
    )

    # This global window and the broadcast of its result handle only one row per range partition.
    preceding_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = ranged_df.groupBy("range_id").agg(F.max(response).alias("last"))
    carryover_df = carryover_df.select(
        "range_id", F.max("last").over(preceding_window).alias("inherited")
    )

    running_window = Window.partitionBy("range_id", "canonical_url").orderBy(
        *sort_cols[1:]
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fallback_response = F.when(
        F.col("inherited.canonical_url") == F.col("canonical_url"), F.col("inherited")
    )
    return (
        ranged_df.withColumn(
            "response", F.last(response, ignorenulls=True).over(running_window)
        )
        .join(F.broadcast(carryover_df), "range_id")
        .withColumn("response", F.coalesce("response", fallback_response))
    )


def _validation_status() -> Column:
    def matches_response(
        col_name: str, normalize: Callable[[Column], Column]
    ) -> Column:
        return normalize(F.col(col_name)) == normalize(F.col(f"response.{col_name}"))

    # Digests from different algorithms are not comparable.
    same_algorithm = matches_response(
        "payload_digest", lambda digest: F.substring_index(digest, ":", 1)
    )
    is_match = F.coalesce(
        F.when(
            same_algorithm, F.col("payload_digest") == F.col("response.payload_digest")
        ),
        matches_response("etag", canonical_tag),
        matches_response("last_modified", canonical_time),
        F.btrim("refers_to", F.lit("<> "))
        == F.btrim("response.record_id", F.lit("<> ")),
        F.unix_seconds("refers_to_date") == F.unix_seconds("response.fetched_at"),
    )
    validator_cols = (
        "payload_digest",
        "etag",
        "last_modified",
        "refers_to",
        "response.etag",
        "response.last_modified",
    )
    has_no_validators = F.isnull(F.coalesce(*validator_cols)) & F.isnull(
        "refers_to_date"
    )
    return (
        F.when(F.coalesce(is_match, has_no_validators), "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverifiable")
    )


def _canonical_payload_digest() -> Column:
    """Return the canonical payload digest, or null if it only hashes a revisit's empty body rather than the page."""
    digest = canonical_digest(F.col("payload_digest"))
    return F.when(
        (F.col("record_type") == "response") | ~digest.isin(EMPTY_DIGESTS), digest
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        character = F.char(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        normalized = F.when(character.rlike(UNRESERVED), character).otherwise(
            F.upper(part)
        )
        return F.when(part.rlike(f"^{ESCAPE}"), normalized).otherwise(part)

    return F.array_join(
        F.transform(F.split(text, f"(?={ESCAPE})|(?<={ESCAPE})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    # A trailing dot segment refers to a directory, so append a slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
    )
    return F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        ),
    )
