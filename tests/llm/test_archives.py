"""All archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from hostsieve.llm.archive_records import CorruptArchiveError, read_arc, read_warc
from hostsieve.llm.archives import archive_pages, convert_arc_to_warc, read_warc_records
from tests.compare import assert_rows_equal

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
RECORD_LIKE_PAYLOAD = b"\n\nhttp://b.example/ 0.0.0.0 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\xff\x00"


def arc(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    extra_fields = {1: "", 2: "200 - - 0 x.arc "}[version]
    version_block = (
        "filedesc://x.arc",
        "19990101000000",
        b"%d 0 Test\nfields\n" % version,
    )
    return [
        f"{url} 192.0.2.1 {date} text/html {extra_fields}{len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in (version_block, *captures)
    ]


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "arc").mkdir()
    return tmp_path / "arc", tmp_path / "warc"


@pytest.mark.parametrize("version", [1, 2])
def test_declared_lengths_delimit_records(version):
    data = b"".join(
        arc(version, ("http://a.example/a b 7", "200102030405", RECORD_LIKE_PAYLOAD))
    )
    _, record = read_arc(io.BytesIO(data))
    assert (record.url, record.ip) == ("http://a.example/a b 7", "192.0.2.1")
    assert (record.date, record.content_type) == ("2001-02-03T04:05:00Z", "text/html")
    assert record.block == RECORD_LIKE_PAYLOAD


@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        (arc(1, ("u", "20010101", b"x"))[1:], "no version block"),
        ([arc(1)[0].replace(b"1 0 Test", b"3 0 Test")], "neither 1 nor 2"),
        (arc(2) + arc(1, ("u", "20010101", b"x"))[1:], "malformed header"),
        (arc(1, ("u", "20011301", b"x")), "not a date"),
        ([*arc(1), b"u - 20010101 a/b 999999999999999\nxy"], "lacks 999999999999997"),
    ],
)
def test_corrupt_archive_raises_descriptive_error(records, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(read_arc(io.BytesIO(b"".join(records))))


def test_conversion_preserves_payloads_and_writes_duplicates_as_revisits(
    spark, folders
):
    source, target = folders
    large_payload = bytes(range(256)) * 20_000
    v1_records = arc(
        1,
        ("http://late/é", "20030101", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        ("dns:a", "20010101", RECORD_LIKE_PAYLOAD),
    )
    v2_records = arc(
        2,
        ("http://early/", "20020101", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        ("http://early/", "20020101", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        ("http://large/", "20020101", HTTP_HEADER + large_payload),
        *[("http://empty/", "20020101", HTTP_HEADER)] * 2,
    )
    (source / "one 1.arc").write_bytes(b"".join(v1_records))
    (source / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    report = convert_arc_to_warc(spark, str(source), str(target), min_revisit_bytes=1)
    assert_rows_equal(
        report.drop("warc_file"),
        [("one 1.arc", 3, 1, None), ("two.arc.gz", 6, 1, None)],
    )

    records = read_warc_records(spark, str(target)).collect()
    uri_by_id = {record.record_id: record.target_uri for record in records}
    assert len(uri_by_id) == 9 and all(record.intact for record in records)
    assert sorted(
        (r.record_type, r.target_uri, uri_by_id.get(r.refers_to), r.payload)
        for r in records
        if r.record_type != "warcinfo"
    ) == [
        ("resource", "dns:a", None, RECORD_LIKE_PAYLOAD),
        ("response", "http://early/", None, RECORD_LIKE_PAYLOAD),
        *[("response", "http://empty/", None, b"")] * 2,
        ("response", "http://large/", None, large_payload),
        ("revisit", "http://early/", "http://early/", b""),
        ("revisit", "http://late/%C3%A9", "http://early/", b""),
    ]
    output_files = {path.name: path.read_bytes() for path in target.iterdir()}
    *_, (fields, _) = read_warc(
        io.BytesIO(gzip.decompress(output_files["two.arc.gz.warc.gz"]))
    )
    assert fields["warc-payload-digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    convert_arc_to_warc(spark, str(source), str(target), min_revisit_bytes=1)
    assert {path.name: path.read_bytes() for path in target.iterdir()} == output_files


def test_corrupt_file_is_partially_converted_without_blocking_others(spark, folders):
    source, target = folders
    records = arc(
        1, *[(f"http://{n}/", "20010101", HTTP_HEADER + b"same") for n in (1, 2, 3)]
    )
    (source / "cut.arc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-30])
    (source / "empty.arc").write_bytes(b"")
    (source / "not gzip.arc.gz").write_bytes(b"plain")
    report = convert_arc_to_warc(
        spark, str(source), str(target), precedence=-F.col("ordinal")
    )
    assert_rows_equal(
        report.select("file", "n_records", F.col("damage").isNotNull()),
        [("cut.arc.gz", 3, True), ("not gzip.arc.gz", 0, True)],
    )
    assert_rows_equal(
        read_warc_records(spark, str(target)).select("record_type", "target_uri"),
        [("warcinfo", None), ("revisit", "http://1/"), ("response", "http://2/")],
    )


def test_empty_source_directory(spark, folders):
    source, target = map(str, folders)
    assert_rows_equal(convert_arc_to_warc(spark, source, target), [])
    assert_rows_equal(read_warc_records(spark, target), [])


def test_duplicate_payloads_keep_lowest_page_id_as_response(spark, folders):
    large_payload = b"long " * 1_000_000
    pages = [
        (10, RECORD_LIKE_PAYLOAD),
        (9, RECORD_LIKE_PAYLOAD),
        (9, RECORD_LIKE_PAYLOAD),
        (None, b""),
        (2, b""),
        (-1, b""),
        (3, large_payload),
    ]
    for version in (1, 2):
        captures = [
            (
                "http://a.example/",
                "20010101",
                b"HTTP/1.1 200 OK\r\nX-Page-Id: %r\r\n\r\n%s" % page,
            )
            for page in pages[version - 1 :: 2]
        ]
        (folders[0] / f"{version}.arc").write_bytes(b"".join(arc(version, *captures)))
    expected, first_id_by_payload = [], {}
    for page_id, payload in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_rows_equal(archive_pages(spark, *map(str, folders)), expected)


def test_archive_pages_handles_empty_input_and_raises_on_corrupt_file(spark, folders):
    assert_rows_equal(archive_pages(spark, *map(str, folders)), [])
    (folders[0] / "cut.arc").write_bytes(
        b"".join(arc(1, ("u", "20010101", HTTP_HEADER + RECORD_LIKE_PAYLOAD)))[:-9]
    )
    with pytest.raises(CorruptArchiveError, match="cut.arc"):
        archive_pages(spark, *map(str, folders))
