"""Crawl payload deduplication: store each payload once and replace duplicates with WARC revisit records.

Only headers are shuffled by digest. Payloads are not shuffled if the revisits are small enough to
broadcast. Otherwise they are shuffled once by record id, which avoids skew from frequent payloads.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.corpus import stored
from leadflow.llm.warc import RECORD_SCHEMA
from leadflow.operators.joins import broadcast_if_small, lookup_join

# The base-32 alphabets of Spark's conv() and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Maps the original's columns to a revisit's reference columns. Key order is the sort order that selects the original.
_REFERENCE_COLUMNS = {
    "page_id": "refers_to_page_id",
    "record_id": "refers_to_id",
    "url": "refers_to_url",
    "date": "refers_to_date",
}
_REFERENCE_BYTES = 200


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``. ``captured_at`` defaults to now.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Rows that match on all three
    columns are treated as the same capture and share a record id. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = with_payload_digest(
        pages.select(
            F.col("page_id").cast("bigint"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
    )
    columns = {
        "record_type": F.lit("response"),
        "record_id": _record_id(
            F.concat_ws(" ", F.lit(date), "page_id", "payload_digest", "url")
        ),
        "date": F.lit(date),
        "http_head": F.format_string(_HTTP_HEAD, F.octet_length("payload")).cast(
            "binary"
        ),
        **dict.fromkeys(_REFERENCE_COLUMNS.values(), F.lit(None).cast("string")),
        "refers_to_page_id": F.lit(None).cast("bigint"),
    }
    return captures.withColumns(columns).select(*RECORD_SCHEMA.names)


def with_payload_digest(records: DataFrame) -> DataFrame:
    """Set ``payload_digest`` to the Base32-encoded SHA-1 of ``payload``, prefixed with ``sha1:``."""
    hex_chunks = (
        F.substring("payload_digest", start, 10) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    digest = F.concat(F.lit("sha1:"), F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS))
    return records.withColumn("payload_digest", F.sha1("payload")).withColumn(
        "payload_digest", digest
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's headers, joined to the ``original`` response that holds its payload.

    ``payload_bytes`` is the payload size of a response or, for a revisit, of its original. The original
    for each digest is the response with the largest ``page_id``; nulls sort lowest, and record ids break
    ties. ``original`` is a struct of ``page_id``, ``record_id``, ``url`` and ``date``, and is null if the
    record has no digest or no response matches it.
    """
    headers = stored(
        records.withColumn("payload_bytes", F.octet_length("payload")).drop(
            "payload", "http_head"
        )
    )
    originals = (
        headers.filter("record_type = 'response' AND payload_digest IS NOT NULL")
        .groupBy("payload_digest")
        .agg(
            F.max(F.struct(*_REFERENCE_COLUMNS)).alias("original"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    resolved = lookup_join(headers, originals, "payload_digest")
    payload_bytes = F.coalesce("payload_bytes", "original_bytes").cast("bigint")
    return resolved.withColumn("payload_bytes", payload_bytes).drop("original_bytes")


def deduplicate_records(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Convert duplicate responses into revisits of the original, and assign new ids to all records.

    Responses with payloads under ``min_bytes`` are not converted. Existing revisits are also updated to
    reference the original, or keep their current reference if the payload is not in the input. No record
    is dropped, and records that share an id are handled identically.
    """
    is_duplicate = f"original.record_id != record_id AND (record_type = 'revisit' OR payload_bytes >= {min_bytes})"
    revisits = (
        resolve_revisits(records)
        .filter(is_duplicate)
        .groupBy("record_id")
        .agg(F.expr("max(original) AS original"))
    )
    revisits = stored(revisits)
    size_bytes = revisits.selectExpr(
        f"sum(zeroifnull(octet_length(original.url)) + {_REFERENCE_BYTES})"
    ).first()[0]
    joined = records.join(
        broadcast_if_small(revisits, size_bytes or 0), "record_id", "left"
    )

    run_id = F.lit(uuid.uuid4().hex)
    is_revisit = F.isnotnull("original")
    references = {
        name: F.col("original")[field] for field, name in _REFERENCE_COLUMNS.items()
    }
    references["refers_to_id"] = _record_id(
        F.concat_ws(" ", run_id, references["refers_to_id"])
    )
    columns = {
        "record_id": _record_id(F.concat_ws(" ", run_id, "record_id")),
        "record_type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "payload": F.when(~is_revisit, F.col("payload")),
        **{
            name: F.when(is_revisit, value).otherwise(F.col(name))
            for name, value in references.items()
        },
    }
    return joined.withColumns(columns).select(*RECORD_SCHEMA.names)


def _record_id(name: Column) -> Column:
    """Return a name-based UUID formatted as a WARC record id."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
