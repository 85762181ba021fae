"""Test WARC round trips and parsing of handcrafted archives. All corrupt files are synthetic."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from carelake.llm import queries
from carelake.llm.warc import extract_pages, read_archives, write_archives
from carelake.llm.warc_format import read_records, write_frames
from carelake.session import scratch_table
from tests.comparison import collect_tuples
from tests.llm.corpus import (
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block: bytes = b"hello") -> bytes:
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01\r\n"
        f"Note: folded\r\n\tline\r\nWARC-Payload-Digest: sha1:{digest(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def entries(archive: bytes, max_bytes: int = 1 << 20) -> list[dict]:
    return list(read_records(io.BytesIO(archive), max_bytes))


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        *(
            (n, f"http://example.org/{n}", generate_text(n), None)
            for n in range(10, 200)
        ),
        (-5, "http://example.org/a b\r\nWARC-Type: evil", warc_like_html, None),
        *((n, None, warc_like_html, -5) for n in (3, 4, None)),
        (1, "", None, None),
        (2, "x", "", 1),
        *[(6, "x", generate_text("long", 300_000), None)] * 2,
    ]
    pages_df = with_conflicting_columns(
        table(spark, [dict(zip(SCHEMA.names, page)) for page in pages], SCHEMA)
    )
    folder = str(tmp_path / "my archives")
    assert sum(
        row.records for row in write_archives(pages_df, folder).collect()
    ) == len(pages)

    expected = Counter()
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        record_fields = (
            ("response", None, payload)
            if original_id is None
            else ("revisit", original_id, b"")
        )
        expected[page_id, len(payload), digest(payload), *record_fields] += 1
    assert (
        Counter(collect_tuples(extract_pages(read_archives(spark, folder)).drop("url")))
        == expected
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, folder)


def test_round_trip_handles_small_payloads_and_empty_input(spark, tmp_path):
    input_df = table(spark, [{"page_id": n, "html": "tiny"} for n in range(3)], SCHEMA)
    write_archives(input_df, str(tmp_path / "small"), min_revisit_bytes=5)
    pages_df = extract_pages(read_archives(spark, str(tmp_path / "small")))
    assert (
        collect_tuples(pages_df, "record_type", "url")
        == [("response", "about:blank")] * 3
    )
    write_archives(table(spark, [], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    def scratch_table_with_retry(files_df):
        files_df.collect()
        return scratch_table(files_df)

    monkeypatch.setattr("carelake.llm.warc.scratch_table", scratch_table_with_retry)
    pages_df = table(
        spark, [{"page_id": n, "html": generate_text(n)} for n in range(30)], SCHEMA
    )
    write_archives(pages_df, f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").count() == 30


def test_decompression_requires_leading_dictionary_frame():
    blocks = [generate_text(n).encode() for n in range(300)]
    sink = io.BytesIO()
    write_frames(map(record, blocks), sink, level=3)
    archive = sink.getvalue()
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    assert [entry["payload"] for entry in entries(archive)] == blocks
    assert all("error" in entry for entry in entries(archive[8 + size :]))

    raw_dict = zstandard.decompress(archive[8 : 8 + size])
    raw_dict_archive = (
        struct.pack("<II", magic, len(raw_dict)) + raw_dict + archive[8 + size :]
    )
    assert [entry["payload"] for entry in entries(raw_dict_archive)] == blocks


def test_reader_handles_extension_frames_unsized_frames_and_folded_headers():
    unsized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        record(b"\0" * 400_000)
    )
    first, second = entries(
        unsized_frame
        + struct.pack("<II", 0x184D2A50, 2)
        + b"hi"
        + zstandard.compress(record(b""))
    )
    assert (len(first["payload"]), first["headers"]["note"]) == (400_000, "folded line")
    assert (second["offset"], second["payload"]) == (len(unsized_frame) + 10, b"")


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (record().replace(b"WARC/1.0", b"WARC/9"), "version"),
        (record().replace(b"WARC-Date: ", b"Date: "), "lacks warc-date"),
        (record().replace(b"Note:", b"Note"), "no named field"),
        (record().replace(b"Length: 5", b"Length: 6"), "Content-Length"),
        (record().replace(b"Length: 5", b"Length: five"), "Content-Length"),
        (record()[:-2], "Content-Length"),
        (record() + record(), "Content-Length"),
        (record().replace(b"hello", b"jello"), "digest"),
        (record(b"0" * 2000), "larger"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_malformed_record_does_not_affect_next_record(damaged, message):
    invalid, valid = entries(
        zstandard.compress(damaged) + zstandard.compress(record()), max_bytes=1000
    )
    assert message in invalid["error"] and valid["payload"] == b"hello"


def test_detects_truncated_or_corrupted_archives(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    for offset in range(1, len(frame)):
        assert "error" in entries(frame + frame[:offset])[-1]
        corrupted = frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        assert "error" in entries(corrupted)[0]

    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:20])
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_tuples(permissive_df, "offset", "payload") == [
        (0, b"hello"),
        (len(frame), None),
    ]
    with pytest.raises(Exception, match="ends inside a frame"):
        read_archives(spark, str(tmp_path)).collect()


def test_round_trip_query_returns_every_page(spark, data_dir):
    folder = data_dir / "sf0.01"
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_parquet_rows(folder, "pages")
    }
    actual = collect_tuples(
        queries.warc_round_trip(spark, str(folder)),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == sorted(
        (page_id, len(payload), digest(payload))
        for page_id, payload in payloads.items()
    )
