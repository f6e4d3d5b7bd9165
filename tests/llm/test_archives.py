"""Tests for ARC-to-WARC conversion, using synthetic files with some deliberate corruption."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql.functions import col

from fluidledger.llm.archive_records import ArcReader, reading, writing
from fluidledger.llm.archives import convert_arc_to_warc, read_warc
from tests.support.compare import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains fake record headers, so the parser must use the declared length to find its end.
LARGE_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://x/ 1.1.1.1 19990101000000 text/html 5\n\xff\x00"
    * 40_000
)


def record(
    url: str, date: str, content: bytes, version: int = 1, kind: str = "text/html"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 10.0.0.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return record(
        "filedesc://old.arc", "19960923142103", b"%d 0 Test\n" % version, version
    )


@pytest.fixture
def legacy(tmp_path):
    arc_dir = tmp_path / "old archives"
    arc_dir.mkdir()
    v1_records = [
        make_version_block(1),
        record("http://a/late copy", "19990102030405", HTTP_HEADER + LARGE_PAYLOAD),
        record(
            "http://a/small",
            "199901020304",
            HTTP_HEADER + b"same",
            kind="text/html; charset=x",
        ),
        b"a line of noise\n",
        record("dns:a", "19991341000000", b"10.0.0.1", kind="text/dns"),
        record("http://a/cut", "19990102030405", HTTP_HEADER + b"12345678")[:-5],
    ]
    v2_records = [
        make_version_block(2),
        record("http://b/early", "19970101000000", HTTP_HEADER + LARGE_PAYLOAD, 2),
        record("http://b/small", "19970101000000", HTTP_HEADER + b"same", 2),
        record("http://b/empty", "19970101000000", HTTP_HEADER, 2),
    ]
    (arc_dir / "one.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    return str(arc_dir)


def test_converts_arc_v1_and_v2_with_types_dates_and_digests(spark, legacy, tmp_path):
    report = convert_arc_to_warc(spark, legacy, f"{tmp_path}/new")
    count_columns = ("records", "revisits", "truncated", "skipped_lines")
    assert collect_sorted_rows(report, *count_columns) == [(4, 0, 0, 0), (5, 1, 1, 1)]
    records = read_warc(spark, f"{tmp_path}/new").withColumn(
        "date", col("date").cast("string")
    )
    rows = records.collect()
    by_url = {row.url: row for row in rows if row.record_type != "warcinfo"}
    assert {
        url: (row.record_type, row.date, row.payload) for url, row in by_url.items()
    } == {
        "http://a/late%20copy": ("revisit", "1999-01-02 03:04:05", None),
        "http://a/small": ("response", "1999-01-02 03:04:00", b"same"),
        "dns:a": ("resource", "1970-01-01 00:00:00", b"10.0.0.1"),
        "http://a/cut": ("response", "1999-01-02 03:04:05", b"1234"),
        "http://b/early": ("response", "1997-01-01 00:00:00", LARGE_PAYLOAD),
        "http://b/small": ("response", "1997-01-01 00:00:00", b"same"),
        "http://b/empty": ("response", "1997-01-01 00:00:00", b""),
    }
    revisit = by_url["http://a/late%20copy"]
    original = by_url["http://b/early"]
    assert (revisit.refers_to, revisit.refers_to_url) == (
        original.record_id,
        original.url,
    )
    assert (
        revisit.payload_digest
        == original.payload_digest
        == hashlib.sha1(LARGE_PAYLOAD).hexdigest()
    )
    assert revisit.payload_bytes == len(LARGE_PAYLOAD)
    assert len({row.record_id for row in rows}) == 9


def test_conversion_is_deterministic_and_does_not_overwrite(spark, legacy, tmp_path):
    for name in ("first", "second"):
        convert_arc_to_warc(spark, legacy, (tmp_path / name).as_uri())
    for output_file in (tmp_path / "first").iterdir():
        assert (
            output_file.read_bytes()
            == (tmp_path / "second" / output_file.name).read_bytes()
        )
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, legacy, f"{tmp_path}/first")


def test_preference_selects_which_duplicate_keeps_payload(
    spark_at_scale, legacy, tmp_path
):
    convert_arc_to_warc(
        spark_at_scale, legacy, f"{tmp_path}/new", 4, preference=col("url")
    )
    revisits = read_warc(spark_at_scale, f"{tmp_path}/new").filter(
        "record_type = 'revisit'"
    )
    assert collect_sorted_rows(revisits, "url") == [
        ("http://b/early",),
        ("http://b/small",),
    ]


def test_read_fails_on_payload_digest_mismatch(spark, tmp_path):
    corrupt = f"WARC/1.1\r\nWARC-Payload-Digest: sha1:{'A' * 32}\r\nContent-Length: 1\r\n\r\nx"
    (tmp_path / "damaged.warc").write_bytes(corrupt.encode())
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert convert_arc_to_warc(spark, f"{tmp_path}/old", f"{tmp_path}/new").isEmpty()
    assert read_warc(spark, f"{tmp_path}/new").isEmpty()


def test_failed_write_leaves_no_readable_output(spark, tmp_path):
    with pytest.raises(RuntimeError), writing(f"{tmp_path}/half.warc") as stream:
        stream.write(b"WARC/1.1\r\n")
        raise RuntimeError("executor lost")
    assert read_warc(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "damage", [b"not gzip", gzip.compress(b"", mtime=0)[:10] + b"\xff" * 20]
)
def test_corrupt_gzip_error_includes_filename(tmp_path, damage):
    path = tmp_path / "rotten.arc.gz"
    path.write_bytes(gzip.compress(make_version_block(1)) + damage)
    with pytest.raises(ValueError, match="rotten.arc.gz"), reading(str(path)) as stream:
        list(ArcReader(stream))
