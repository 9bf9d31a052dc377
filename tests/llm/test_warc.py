"""Tests for exact WARC round trips. The corrupt archives are synthetic."""

import gzip
import json
from datetime import UTC, datetime

import pytest

from chartlake.llm import warc
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df
from tests.tables import read_folder, write_folder

CAPTURED_AT = datetime(2024, 5, 1, tzinfo=UTC)


def record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [b"", b"\r\n\r\n", record(99, b"inside"), bytes(range(256)) * 10_000]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def normalise(spark, tmp_path, files) -> dict[str, tuple]:
    input_dir = write_folder(tmp_path / "in", files)
    report = warc.normalise_archives(spark, input_dir, str(tmp_path / "out")).collect()
    return {row.archive: (row.records, row.error is not None) for row in report}


def test_each_record_is_written_as_an_indexed_gzip_member(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    files = {
        "one stream.warc.gz": gzip.compress(warc_bytes),
        "_sub/cut anywhere.warc.gz": gzip.compress(warc_bytes[:30])
        + gzip.compress(warc_bytes[30:]),
    }
    assert normalise(spark, tmp_path, files | {"notes.txt": ""}) == dict.fromkeys(
        files, (4, False)
    )
    output_files = read_folder(tmp_path / "out")
    archive = output_files["one stream.warc.gz"]
    index = [
        json.loads(line) for line in output_files["one stream.warc.gz.idx"].splitlines()
    ]
    members = [archive[entry["offset"] :][: entry["length"]] for entry in index]
    assert [gzip.decompress(member) for member in members] == RECORDS
    assert b"".join(members) == archive

    normalise(spark, tmp_path, files)
    assert read_folder(tmp_path / "out") == output_files

    filtered_index_df = warc.read_index(spark, f"{tmp_path}/out").where(
        "id = '<urn:test:2>'"
    )
    records = warc.read_records(filtered_index_df, f"{tmp_path}/out").collect()
    assert [row.payload for row in records] == [BLOCKS[2]] * 2


def test_reports_corrupt_archives_and_keeps_valid_records(spark, tmp_path):
    cases = {
        "empty.warc.gz": (b"", (0, False)),
        "not gzip.warc.gz": (RECORDS[0], (0, True)),
        "cut stream.warc.gz": (gzip.compress(b"".join(RECORDS))[:-200], (3, True)),
        "cut block.warc.gz": (gzip.compress(RECORDS[0] + RECORDS[3][:500]), (1, True)),
        "cut header.warc.gz": (gzip.compress(RECORDS[0] + RECORDS[1][:25]), (1, True)),
        "no length.warc.gz": (gzip.compress(b"WARC/1.1\r\nA: b\r\n\r\n"), (0, True)),
    }
    report = normalise(
        spark, tmp_path, {name: content for name, (content, _) in cases.items()}
    )
    assert report == {name: expected for name, (_, expected) in cases.items()}
    index_df = warc.read_index(spark, f"{tmp_path}/out")
    assert len(warc.read_records(index_df, f"{tmp_path}/out").collect()) == 5


def test_pages_round_trip_and_revisit_records_have_no_payload(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        "é" * 50,
        "é" * 50,
        "y" * 99,
        "y" * 99,
    ]
    urls = [None, "http://example.org/a b\r\nX: y"]
    rows = [(n, urls[n % 2], body) for n, body in enumerate(bodies)]
    pages_df = make_df(spark, rows, page_id="int64", url="string", html="string")
    stream_dir = f"{tmp_path}/streams"
    seekable_dir = f"{tmp_path}/seekable"
    warc.write_archives(pages_df, stream_dir, CAPTURED_AT)
    warc.normalise_archives(spark, stream_dir, seekable_dir)
    records = warc.read_records(
        warc.read_index(spark, seekable_dir), seekable_dir
    ).collect()
    records.sort(key=lambda row: int(row.fields["page-id"]))

    payloads = [(body or "").encode() for body in bodies]
    assert [row.payload for row in records] == [*payloads[:-3], b"", *payloads[-2:]]
    assert records[-3].fields["warc-refers-to"] == records[-4].fields["warc-record-id"]
    target_uris = {row.fields["warc-target-uri"] for row in records}
    assert target_uris == {"about:blank", "http://example.org/a%20b%0D%0AX:%20y"}
    with pytest.raises(ValueError, match="not empty"):
        warc.write_archives(pages_df, stream_dir, CAPTURED_AT)
    with pytest.raises(ValueError, match="outside"):
        warc.normalise_archives(spark, stream_dir, stream_dir)
