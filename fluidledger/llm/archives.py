"""Convert legacy ARC web archives to WARC, and read WARC files into a DataFrame.

ARC records have no identifiers, types or digests, so these are generated, and duplicate payloads
are stored only once. The archives are read twice: first to catalogue their records, then to convert
them. Only the catalogue is shuffled; payloads are streamed from file to file within each task.

Folders must be on a file system that both Spark and PyArrow can access from every executor.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, try_to_timestamp
from pyspark.sql.pandas.types import from_arrow_schema

from fluidledger.llm import archive_records as records
from fluidledger.operators.joins import join_group_summary, collect_salt_mask
from fluidledger.sources import filesystem
from fluidledger.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES, _ROW_BYTES = 4 << 20, 1000

_CATALOGUE_SCHEMA = pa.schema(
    {
        "archive": "string",
        "offset": "int64",
        "record_id": "string",
        "url": "string",
        "date": "string",
        "payload_bytes": "int64",
        "digest": "binary",
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "archive": "string",
        "warc": "string",
        "records": "int64",
        "revisits": "int64",
        "truncated": "int64",
        "skipped_lines": "int64",
    }
)
_WARC_RECORD_SCHEMA = pa.schema(
    {
        "archive": "string",
        "record_id": "string",
        "record_type": "string",
        "url": "string",
        "date": "string",
        "refers_to": "string",
        "refers_to_url": "string",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "payload": "binary",
    }
)

Batches = Iterator[pa.RecordBatch]


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 1000,
    preference: Column | None = None,
) -> DataFrame:
    """Convert each ARC file NAME in the `source` folder to NAME.warc.gz in a new `target` folder.

    Version blocks become `warcinfo` records, HTTP captures `response` and the rest `resource`.
    Untruncated responses with payloads of at least `min_revisit_bytes` are deduplicated by payload:
    the one with the lowest `preference` (an expression over `url`, `date`, `archive` and `offset`;
    `date` by default) keeps the payload, and the others become `revisit` records. Ties are broken
    by file and offset. Record IDs are derived from the file name and offset, so the output is
    byte-identical across runs and task retries.

    Returns one row per file: `archive`, `warc`, and counts of `records`, `revisits`, `truncated`
    records and `skipped_lines`. An empty folder returns no rows. Empty and very large payloads are
    preserved in full, and a repeated capture gets its own record. See `ArcReader` for how corrupt
    records are handled.
    """
    if filesystem.list_folder(spark, target):
        raise FileExistsError(f"not empty: {target}")
    archives = _list_archives(spark, source, "*.{arc,arc.gz}")
    n_partitions = max(archives.count(), 1)
    catalogue = archives.repartition(n_partitions).mapInArrow(
        _catalogue_archives, from_arrow_schema(_CATALOGUE_SCHEMA)
    )
    catalogue = materialize(catalogue.where(col("payload_bytes") >= min_revisit_bytes))
    revisits = _find_revisits(
        catalogue, col("date") if preference is None else preference
    )
    filesystem.make_folder(spark, target)
    plans = archives.join(revisits.hint("merge"), "archive", "left").repartition(
        n_partitions
    )
    convert_partition = partial(_convert_archives, target.rstrip("/"))
    return materialize(
        plans.mapInArrow(convert_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's WARC files into one row per record, streaming each file in a single task.

    Returns `archive`, `record_id`, `record_type`, `url`, `date`, `refers_to`, `refers_to_url`,
    `payload_bytes`, `payload_digest` (hex SHA-1) and, if `payloads` is true, `payload`. A revisit
    has a null payload, with the size and digest of the payload it refers to. The job fails if a
    payload doesn't match its declared SHA-1.
    """
    archives = _list_archives(spark, folder, "*.{warc,warc.gz}")
    repartitioned = archives.repartition(max(archives.count(), 1))
    warc_records = repartitioned.mapInArrow(
        partial(_read, payloads), from_arrow_schema(_WARC_RECORD_SCHEMA)
    )
    warc_records = warc_records.withColumn("date", try_to_timestamp("date"))
    return warc_records if payloads else warc_records.drop("payload")


def _list_archives(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    files = spark.read.load(
        filesystem.require_exists(spark, folder),
        "binaryFile",
        pathGlobFilter=glob_pattern,
    )
    return files.select(col("path").alias("archive"))


def _find_revisits(catalogue: DataFrame, preference: Column) -> DataFrame:
    """Return `revisits` per archive: each duplicate's offset and the original it refers to."""
    candidate = struct(
        preference.alias("rank"), "archive", "offset", "record_id", "url", "date"
    )
    salt_expr = "xxhash64(record_id)"
    originals = catalogue.groupBy("digest").agg(
        F.min(candidate).alias("original"),
        count("*").alias("copies"),
        collect_salt_mask(salt_expr),
    )
    joined = join_group_summary(
        catalogue, originals.where("copies > 1"), ["digest"], "inner", salt_expr
    )
    duplicates = joined.where("record_id != original.record_id")
    revisit = struct("offset", "original.record_id", "original.url", "original.date")
    return duplicates.groupBy("archive").agg(collect_list(revisit).alias("revisits"))


def _catalogue_archives(batches: Batches) -> Batches:
    def iter_entries(archive: str) -> Iterator[dict[str, Any]]:
        with records.reading(archive) as stream:
            for record in records.ArcReader(stream):
                if record.head and not record.truncated:
                    yield {
                        "archive": archive,
                        "offset": record.offset,
                        **_record_identifiers(archive, record),
                        "payload_bytes": len(record.payload),
                        "digest": hashlib.sha256(record.payload).digest(),
                    }

    for batch in batches:
        for archive in batch["archive"].to_pylist():
            yield from _to_record_batches(iter_entries(archive), _CATALOGUE_SCHEMA)


def _convert_archives(target: str, batches: Batches) -> Batches:
    for plan in (plan for batch in batches for plan in batch.to_pylist()):
        archive = plan["archive"]
        counts = Counter(records=0, revisits=0, truncated=0)
        originals_by_offset = {
            revisit["offset"]: revisit for revisit in plan["revisits"] or ()
        }
        warc_path = f"{target}/{_basename(archive)}.warc.gz"
        with records.reading(archive) as stream, records.writing(warc_path) as output:
            for record in (reader := records.ArcReader(stream)):
                original = originals_by_offset.get(record.offset)
                output.write(_to_warc_record(archive, record, original))
                counts.update(
                    records=1, revisits=bool(original), truncated=record.truncated
                )
        report = {
            "archive": archive,
            "warc": warc_path,
            **counts,
            "skipped_lines": reader.skipped_lines,
        }
        yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)


def _record_identifiers(archive: str, record: records.ArcRecord) -> dict[str, str]:
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"arc:{_basename(archive)}#{record.offset}"
    )
    return {
        "record_id": f"<{record_uuid.urn}>",
        "url": _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), record.url),
        "date": record.date.isoformat().replace("+00:00", "Z"),
    }


def _to_warc_record(
    archive: str, record: records.ArcRecord, original: dict[str, Any] | None
) -> bytes:
    identifiers = _record_identifiers(archive, record)
    block = record.head if original else record.head + record.payload
    fields = {
        "WARC-Type": "response" if record.head else "resource",
        "WARC-Record-ID": identifiers["record_id"],
        "WARC-Date": identifiers["date"],
        "WARC-Block-Digest": _labelled_digest(block),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            "application/http;msgtype=response" if record.head else record.content_type
        ),
    }
    if record.url.startswith("filedesc:"):
        fields |= {
            "WARC-Type": "warcinfo",
            "WARC-Filename": f"{_basename(archive)}.warc.gz",
        }
    else:
        fields |= {
            "WARC-Target-URI": identifiers["url"],
            "WARC-IP-Address": None if record.ip in ("-", "0.0.0.0") else record.ip,
            "WARC-Payload-Digest": _labelled_digest(record.payload),
        }
    if original:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "X-Payload-Length": len(record.payload),
        }
    return records.build_warc_member(fields, block)


def _read(payloads: bool, batches: Batches) -> Batches:
    def iter_rows(archive: str) -> Iterator[dict[str, Any]]:
        with records.reading(archive) as stream:
            for fields, _, payload in records.iter_warc_records(stream):
                is_revisit = fields.get("warc-type") == "revisit"
                size, digest = (
                    _parse_size_and_digest(fields)
                    if is_revisit
                    else _verify_payload(fields, payload)
                )
                yield {
                    "archive": archive,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "date": fields.get("warc-date"),
                    "refers_to": fields.get("warc-refers-to"),
                    "refers_to_url": fields.get("warc-refers-to-target-uri"),
                    "payload_bytes": size,
                    "payload_digest": digest,
                    "payload": payload if payloads and not is_revisit else None,
                }

    for batch in batches:
        for archive in batch["archive"].to_pylist():
            yield from _to_record_batches(iter_rows(archive), _WARC_RECORD_SCHEMA)


def _parse_size_and_digest(fields: dict[str, str]) -> tuple[int | None, str | None]:
    """Return the declared payload size and hex SHA-1. Writers encode digests as base32 or hex."""
    algorithm, _, value = fields.get("warc-payload-digest", "").lower().partition(":")
    size = int(fields["x-payload-length"]) if "x-payload-length" in fields else None
    if algorithm != "sha1":
        return size, None
    return size, (
        base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
    )


def _verify_payload(fields: dict[str, str], payload: bytes) -> tuple[int, str]:
    digest = hashlib.sha1(payload).hexdigest()
    if _parse_size_and_digest(fields)[1] not in (None, digest):
        raise ValueError(
            f"record {fields.get('warc-record-id')} doesn't match its digest"
        )
    return len(payload), digest


def _labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _to_record_batches(rows: Iterable[dict[str, Any]], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
