"""Canonicalize HTTP response validators (digests, ETags and dates) so equivalent values compare equal."""

import hashlib
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical digests of an empty payload for each hash algorithm that crawlers use.
EMPTY_DIGESTS = [
    f"{name}:{hashlib.new(name).hexdigest()}"
    for name in ("md5", "sha1", "sha256", "sha512")
]
# The RFC 4648 Base32 alphabet and the corresponding digits used by Spark's ``conv``.
BASE32 = ascii_uppercase + "234567"
CONV_DIGITS = digits + ascii_uppercase[:22]
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
# Date formats from RFC 9110, section 5.6.7: IMF-fixdate and RFC 850 are day-first, and asctime is year-last.
DAY_FIRST_PATTERN = r"(\d{1,2})[ -]+([a-z]{3})[ -]+(\d{4}|\d\d) +(\d\d?:\d\d:\d\d) *(?:gmt|utc?)?([+-]\d{4})?$"
YEAR_LAST_PATTERN = r"([a-z]{3}) +(\d{1,2}) +(\d\d?:\d\d:\d\d) +(\d{4})"


def canonical_digest(digest: Column) -> Column:
    """Normalize an algorithm-prefixed hex, Base32 or Base64 digest to ``sha1:da39...``. Others are only lowercased."""
    prefix = F.concat(
        F.replace(F.lower(F.trim(F.substring_index(digest, ":", 1))), F.lit("-")),
        F.lit(":"),
    )
    value = F.btrim(F.substring_index(digest, ":", -1), F.lit(" ="))
    hex_length = F.length(
        F.get(
            F.filter(
                F.lit(EMPTY_DIGESTS), lambda candidate: candidate.startswith(prefix)
            ),
            0,
        )
    )
    hex_length -= F.length(prefix)

    # Every 8 Base32 digits convert to 10 hex digits.
    chunks = F.regexp_extract_all(
        F.translate(F.upper(value), BASE32, CONV_DIGITS), F.lit("[0-9A-V]{1,8}"), 0
    )
    from_base32 = F.transform(
        chunks, lambda chunk: F.lpad(F.conv(F.rpad(chunk, 8, "0"), 32, 16), 10, "0")
    )
    from_base64 = F.hex(
        F.try_to_binary(F.translate(value, "-_", "+/"), F.lit("base64"))
    )
    decoded = F.when(
        F.length(value) == F.ceil(hex_length * 4 / 5),
        F.left(F.array_join(from_base32, ""), hex_length),
    )
    decoded = decoded.when(F.length(value) == F.ceil(hex_length * 4 / 6), from_base64)
    return F.when(value != "", F.concat(prefix, F.lower(F.coalesce(decoded, value))))


def canonical_tag(entity_tag: Column) -> Column:
    """Strip the weak prefix (``W/``) and quotes from an ETag. Return null if the result is empty."""
    return F.nullif(
        F.regexp_replace(F.trim(entity_tag), '^([Ww]/)?"?|"$', ""), F.lit("")
    )


def canonical_time(http_date: Column) -> Column:
    """Convert an HTTP or ISO 8601 date to a Unix timestamp string, falling back to the normalized input text."""
    text = F.regexp_replace(
        F.lower(F.trim(http_date)), YEAR_LAST_PATTERN, "$2 $1 $4 $3"
    )
    day, month, year, time, offset = (
        F.regexp_extract(text, DAY_FIRST_PATTERN, group) for group in range(1, 6)
    )
    century = F.when(F.length(year) == 4, "").when(year >= "70", "19").otherwise("20")
    iso_date = F.concat_ws(
        "-", F.concat(century, year), F.find_in_set(month, F.lit(MONTHS)), day
    )
    iso_datetime = F.concat(
        iso_date, F.lit("T"), time, F.when(offset == "", "Z").otherwise(offset)
    )
    timestamp = (
        F.when(text.rlike(r"^\d{4}-"), F.upper(text))
        .otherwise(iso_datetime)
        .try_cast("timestamp")
    )
    return F.when(
        text != "", F.coalesce(F.unix_seconds(timestamp).cast("string"), text)
    )
