"""Test WARC parsing and revisit resolution. All URLs, records and corrupt data are synthetic."""

import gzip
import random
import tracemalloc
from base64 import b32encode, b64encode
from collections import Counter
from datetime import UTC, datetime, timedelta
from hashlib import sha1, sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import largest_partition_share
from tests.llm.corpora import with_conflicting_columns
from wattfold.llm import warc
from wattfold.llm.revisits import NOT_MODIFIED_PROFILE, canonical_url, resolve_revisits
from wattfold.llm.validators import canonical_digest, canonical_time
from wattfold.llm.warc import RECORD_FIELDS, parse_archives, read_warc

URL = "http://example.org/a"
PROFILE = f"http://netpreserve.org/warc/1.1{NOT_MODIFIED_PROFILE}"


def make_response(name, minute, url=URL, headers=(("ETag", '"1"'),), **overrides):
    fetched_at = (
        None
        if minute is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    )
    record = {
        "record_id": name,
        "record_type": "response",
        "url": url,
        "fetched_at": fetched_at,
        "status": 200,
    }
    return (
        record
        | {"headers": headers and list(headers), "payload": str(name).encode()}
        | overrides
    )


def make_revisit(*args, **overrides):
    return make_response(
        *args,
        **{"record_type": "revisit", "profile": PROFILE, "status": 304} | overrides,
    )


def serialize_warc_record(record_type, day, block, extra_headers=""):
    header = f"WARC/1.1\r\nWARC-Type: {record_type}\r\nwarc-target-uri: <{URL}>\r\nWARC-Date: 2024-01-{day}T00:00:00Z\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.fixture
def resolve(spark):
    def resolve_records(*records):
        records_df = spark.createDataFrame(
            pa.Table.from_pylist(list(records), RECORD_FIELDS)
        ).repartition(8)
        return resolve_revisits(
            with_conflicting_columns(
                records_df, "row", "response", "outcome", "canonical_url"
            )
        )

    return resolve_records


def test_canonicalizes_urls(spark):
    expected = {
        " HTTP://Example.ORG:80 ": "http://example.org/",
        "https://guest@example.org:443/A%2fb?z=1&utm_source=x&&a=%c3%a4#top": "https://example.org/A%2Fb?a=%C3%A4&z=1",
        "https://example.org:80/100%?gclid=1": "https://example.org:80/100%",
        "http://[::1]:80?q": "http://[::1]/?q",
        "http://example.org/%7euser/%41%2541%zz?%61=%26": "http://example.org/~user/A%2541%zz?a=%26",
        "http://example.org/a/./b/../../../c//d/%2E%2e": "http://example.org/c//",
        "http://example.org/a/.../.b/.?up=/../": "http://example.org/a/.../.b/?up=/../",
        "example.org/a": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_strongest_available_validator_takes_precedence(resolve):
    etag = ("ETag", '"1"')
    other_etag = ("etag", '"2"')
    modified = ("Last-Modified", "Mon")
    modified_later = ("last-modified", "Tue")
    cases = [
        ([etag, modified], None, [("ETAG", 'W/"1"'), modified_later], None, "resolved"),
        ([etag, modified], None, [other_etag, modified], None, "validator_mismatch"),
        ([etag, modified], None, [modified], None, "resolved"),
        ([modified], None, [etag, modified_later], None, "validator_mismatch"),
        ([etag], "sha1:AA", [etag], "sha1:BB", "validator_mismatch"),
        ([etag], "sha1:AA", [other_etag], "SHA1:aa", "resolved"),
        ([etag], "sha1:AA", [etag], "sha256:BB", "resolved"),
        ([etag], None, [modified], None, "unverifiable"),
        ([etag], None, None, None, "unverifiable"),
        (None, "sha1:AA", [(None, None)], None, "resolved"),
    ]
    records = []
    for n, (
        response_headers,
        response_digest,
        revisit_headers,
        revisit_digest,
        _,
    ) in enumerate(cases):
        records.append(
            make_response(
                "page", 1, f"{URL}{n}", response_headers, payload_digest=response_digest
            )
        )
        records.append(
            make_revisit(
                str(n), 2, f"{URL}{n}", revisit_headers, payload_digest=revisit_digest
            )
        )
    rows = resolve(*records).orderBy("record_id").collect()
    assert [row.outcome for row in rows] == [case[-1] for case in cases]
    assert all(
        (row.payload == b"page")
        == (row.headers is not None)
        == (row.outcome == "resolved")
        for row in rows
    )


def test_canonicalizes_digests_and_dates(spark):
    def canonicalize(func, texts):
        return set(spark.range(1).select(F.transform(F.lit(texts), func)).first()[0])

    for algorithm, digest in (("SHA-1", sha1(b"page")), ("sha256", sha256(b"page"))):
        encoded = [
            digest.hexdigest().upper(),
            *(encode(digest.digest()).decode() for encode in (b32encode, b64encode)),
        ]
        assert canonicalize(
            canonical_digest, [f"{algorithm}:{e}" for e in encoded]
        ) == {f"{digest.name}:{digest.hexdigest()}"}
    assert canonicalize(canonical_digest, [None, "", "sha1:", "sha1:" + "?" * 27]) == {
        None,
        "sha1:" + "?" * 27,
    }
    dates = [
        "Sun, 06 Nov 1994 08:49:37 GMT",
        "Sunday, 06-Nov-94 08:49:37 GMT",
        "Sun Nov  6 08:49:37 1994",
    ]
    assert canonicalize(
        canonical_time, [*dates, "6 Nov 1994 09:49:37 +0100", "1994-11-06T08:49:37Z"]
    ) == {"784111777"}
    assert canonicalize(canonical_time, [None, "", "31 Feb 1994 08:49:37"]) == {
        None,
        "31 feb 1994 08:49:37",
    }


def test_only_matching_validators_resolve_regardless_of_format(spark):
    def make_digest_header(body):
        return f"WARC-Payload-Digest: sha1:{sha1(body).hexdigest()}\r\n"

    def make_304_response(header):
        return f"HTTP/1.1 304 Not Modified\r\n{header}\r\n\r\n".encode()

    warc_headers = f"WARC-Record-ID: <urn:a>\r\nWARC-Payload-Digest: sha1:{b32encode(sha1(b'page').digest()).decode()}\r\n"
    response = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nLast-Modified: Sun, 06 Nov 1994 08:49:37 GMT\r\n\r\npage'
    match_mismatch_pairs = [
        [
            (make_304_response('ETag: "1"'), make_digest_header(b"page")),
            (make_304_response('ETag: "1"'), make_digest_header(b"other")),
        ],
        [
            (make_304_response(f'ETag: "{etag}"'), make_digest_header(b""))
            for etag in (1, 2)
        ],
        [
            (make_304_response(f"Last-Modified: Sun Nov  6 08:49:{second} 1994"), "")
            for second in (37, 38)
        ],
        [(b"", f'WARC-Etag: "{etag}"\r\n') for etag in (1, 2)],
        [(b"", f"WARC-Refers-To: <urn:{name}>\r\n") for name in "ab"],
        [
            (b"", f"WARC-Refers-To-Date: {year}-01-01T00:00:00Z\r\n")
            for year in (2024, 2023)
        ],
    ]
    revisits = [
        serialize_warc_record("revisit", day, *case)
        for day, case in enumerate(sum(match_mismatch_pairs, []), 10)
    ]
    revisits_with_profile = b"".join(revisits).replace(
        b"revisit\r\n", f"revisit\r\nWARC-Profile: {PROFILE}\r\n".encode()
    )
    content = (
        serialize_warc_record("response", "01", response, warc_headers)
        + revisits_with_profile
    )
    archive_df = spark.createDataFrame([("a", content)], "path string, content binary")
    rows = (
        resolve_revisits(parse_archives(archive_df))
        .orderBy("fetched_at")
        .select("outcome", "payload")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ("resolved", b"page"),
        ("validator_mismatch", None),
    ] * len(match_mismatch_pairs)


def test_streams_archive_and_truncates_oversized_record(tmp_path):
    with (tmp_path / "large #1.warc").open("wb") as archive:
        for megabytes in [*[1] * 60, 60, 1]:
            archive.write(
                serialize_warc_record("resource", "01", bytes(megabytes << 20))
            )
    tracemalloc.start()
    batches = warc._parse_batches(
        [pa.record_batch({"path": [f"file:{archive.name}"]})], max_record_bytes=2 << 20
    )
    truncated = [flag for batch in batches for flag in batch["truncated"].to_pylist()]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert truncated == [*[False] * 60, True, False] and peak_bytes < 30 << 20


def test_only_permitted_headers_are_updated(resolve):
    response_headers = [
        ("Content-Length", "4"),
        ("Set-Cookie", "a"),
        ("set-cookie", "b"),
        ("X-Hop", "old"),
        ("Server", "s"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("SET-COOKIE", "c"),
        ("Connection", "close , X-Hop"),
        ("X-Hop", "new"),
    ]
    row = resolve(
        make_response("page", 1, URL, response_headers),
        make_revisit("again", 2, URL, [*revisit_headers, ("Age", "1")]),
    ).first()
    assert list(map(tuple, row.headers)) == [
        response_headers[0],
        *response_headers[3:],
        ("SET-COOKIE", "c"),
        ("Age", "1"),
    ]


def test_handles_edge_case_records(resolve):
    rows = resolve(
        *[make_response("whole", 1, payload=b"x" * 5_000_000)] * 2,
        make_response("partial", 2, status=206),
        make_response("cut", 3, truncated=True),
        make_response("undated", None),
        *[make_revisit(None, 4, URL + "#top")] * 2,
        make_revisit("no profile", 4, profile=None),
        make_revisit(
            "other profile",
            4,
            profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        make_revisit("same instant", 1),
        make_revisit("no date", None),
        make_revisit("no url", 4, None),
        {},
    ).collect()
    assert Counter(
        (row.record_id, row.outcome, row.response_id, len(row.payload or ""))
        for row in rows
    ) == {
        (None, "resolved", "whole", 5_000_000): 2,
        ("no profile", "resolved", "whole", 5_000_000): 1,
        ("same instant", "no_earlier_response", None, 0): 1,
        ("no date", "invalid", None, 0): 1,
        ("no url", "invalid", None, 0): 1,
    }
    assert resolve().isEmpty()


def test_url_histories_spanning_partitions_match_brute_force_search(
    resolve, as_on_a_cluster
):
    rng = random.Random(1)
    urls = [URL] * 30 + [f"{URL}{n}" for n in range(30)]
    responses = [
        make_response(f"r{n}", rng.randrange(40), rng.choice(urls[28:]))
        for n in range(50)
    ]
    revisits = [
        make_revisit(f"v{n}", rng.randrange(200), rng.choice(urls)) for n in range(3000)
    ]

    def get_latest_payload(revisit):
        earlier = [
            r
            for r in responses
            if r["url"] == revisit["url"] and r["fetched_at"] < revisit["fetched_at"]
        ]
        return max(
            earlier, key=lambda r: (r["fetched_at"], r["record_id"]), default={}
        ).get("payload")

    resolved_df = resolve(*responses, *revisits)
    assert dict(resolved_df.select("record_id", "payload").collect()) == {
        v["record_id"]: get_latest_payload(v) for v in revisits
    }
    assert largest_partition_share(resolved_df.where(F.col("url") == URL)) < 0.6


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_resolves_revisit_across_archive_files(spark, tmp_path, wrap):
    body = b"\xff\r\n\r\nWARC/1.1\r\n"
    response = serialize_warc_record(
        "response",
        "01",
        b"HTTP/1.1 200 OK\r\nETag: 1\r\nX-Long: a\r\n\tb\r\n\r\n" + body,
    )
    revisit = serialize_warc_record(
        "revisit",
        "02",
        b"HTTP/1.1 304 Not Modified\nETag: 1\n\n",
        f"WARC-Profile: {PROFILE}\r\n",
    )
    (tmp_path / "first.warc").write_bytes(
        wrap(serialize_warc_record("warcinfo", "01", b"software: test"))
        + wrap(response)
    )
    (tmp_path / "second.warc").write_bytes(wrap(revisit))
    (row,) = resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    assert (row.url, row.payload, dict(row.headers)) == (
        URL,
        body,
        {"X-Long": "a b", "ETag": "1"},
    )


def test_handles_corrupt_archives(spark):
    valid_record = serialize_warc_record("resource", "99", b"data")
    archives = {
        "noise": valid_record
        + b"stray\nlines\nWARC/1.1\r\nContent-Length: many\r\n\r\nlost\n"
        + valid_record,
        "cut": valid_record[:-6],
        "broken gzip": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
        "huge length": gzip.compress(
            valid_record.replace(b"Length: 4", b"Length: 9999999999")
        ),
        "empty": b"",
        "null": None,
    }
    rows = parse_archives(
        spark.createDataFrame(archives.items(), "path string, content binary")
    ).collect()
    assert [
        (row.archive, row.record_type, row.truncated, row.fetched_at) for row in rows
    ] == [
        ("noise", "resource", False, None),
        ("noise", "malformed", None, None),
        ("noise", "resource", False, None),
        ("cut", "resource", True, None),
        ("broken gzip", "resource", False, None),
        ("broken gzip", "malformed", None, None),
        ("huge length", "resource", True, None),
    ]
