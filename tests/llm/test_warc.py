import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter, defaultdict

import pytest

from mapsheaf.llm import queries, warc, warc_records
from tests.llm import samples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_round_trip_preserves_every_page(spark, folder):
    pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in samples.read(folder, "pages")
    ]
    ids_by_payload = defaultdict(set)
    for page_id, payload in pages:
        ids_by_payload[payload].add(page_id)
    expected = Counter()
    for page_id, payload in pages:
        original_id = min(ids_by_payload[payload] - {None})
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            digest,
            *(
                ("response", None)
                if page_id == original_id
                else ("revisit", original_id)
            ),
        ] += 1
    assert samples.count_rows(queries.warc_round_trip(spark, folder)) == expected


def test_payloads_round_trip_and_only_large_duplicates_become_revisits(spark, tmp_path):
    pages = [
        (
            i,
            f"http://example.org/{i}",
            ["ab", "é" * 50, samples.make_text(i, 3000)][i % 3],
        )
        for i in range(30)
    ]
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=100,
        file_bytes=10_000,
    )
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == pages
    )
    assert {
        row.page_id: row.original_page_id for row in records if row.refers_to
    } == dict.fromkeys(range(4, 30, 3), 1)
    assert len(list(tmp_path.iterdir())) == len(list(tmp_path.glob("*.warc.gz"))) > 3

    for row in records:
        content = (tmp_path / row.file.rpartition("/")[2]).read_bytes()
        record_bytes = zlib.decompressobj(31).decompress(content[row.offset :])
        assert (
            record_bytes.startswith(b"WARC/1.1\r\n")
            and record_bytes.count(b"WARC-Record-ID") == 1
        )
        assert row.record_id.encode() in record_bytes


def make_warc_record(
    block=b"hello", length=5, digest=b"hello", version=b"WARC/1.0"
) -> bytes:
    """Build a gzipped WARC record as a third-party tool might write it; override the arguments to simulate corruption."""
    header = b"%s\r\nwarc-type: resource\r\nNote: one\r\n two\r\nWARC-Block-Digest: sha256:%s\r\nContent-Length: %d"
    header %= version, hashlib.sha256(digest).hexdigest().encode(), length
    return gzip.compress(b"\r\n\r\n".join([header, block, b""]))


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 14])
def test_reads_third_party_records_with_any_buffer_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    block = b"\r\n\r\n" * 5000
    first, second = warc_records.read(
        io.BytesIO(make_warc_record() + make_warc_record(block, len(block), block)), "a"
    )
    assert (first.payload, first.fields["note"]) == (b"hello", "one two")
    assert (second.offset, second.payload) == (len(make_warc_record()), block)


@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record(length=4),
        make_warc_record(length=60),
        make_warc_record(length=-1),
        make_warc_record(digest=b"other"),
        make_warc_record(version=b"HTTP/1.1"),
        make_warc_record()[:-3],
        make_warc_record()[:-8] + bytes(8),
        b"not gzip",
        warc_records.serialize_record(
            {"WARC-Payload-Digest": warc_records.format_digest(bytes(20))}, b"hello"
        ),
    ],
    ids="short long negative digest version cut checksum foreign payload".split(),
)
def test_corruption_is_reported_with_file_and_offset(damaged):
    with pytest.raises(
        warc_records.CorruptArchiveError,
        match=f"a.warc.gz, record at byte {len(make_warc_record())}:",
    ):
        list(warc_records.read(io.BytesIO(make_warc_record() + damaged), "a.warc.gz"))


def test_finds_all_corrupt_archives_in_one_pass(spark, tmp_path):
    valid_record = make_warc_record()
    contents = {
        "sound": valid_record * 3,
        "cut": valid_record * 2 + valid_record[:-3],
        "altered": make_warc_record(digest=b"other") + valid_record,
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    corrupt_archives = {
        row.file.rpartition("/")[2]: row
        for row in warc.find_corrupt_archives(spark, str(tmp_path)).collect()
    }
    assert {name: row.n_sound for name, row in corrupt_archives.items()} == {
        "cut.warc.gz": 2,
        "altered.warc.gz": 0,
    }
    assert corrupt_archives["cut.warc.gz"].damage.endswith(
        f"byte {2 * len(valid_record)}: the file ends within it"
    )
    assert warc.find_corrupt_archives(spark, str(tmp_path / "sound.warc.gz")).isEmpty()


@pytest.mark.parametrize("name", ["two words", "50%25 é"])
def test_reads_archives_from_paths_with_special_characters(spark, tmp_path, name):
    warc.write_archives(
        spark.createDataFrame([(1, "u", "page")], PAGES_SCHEMA), str(tmp_path / name)
    )
    assert [
        row.payload for row in warc.read_archives(spark, str(tmp_path / name)).collect()
    ] == [b"page"]
