"""The pages and records in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import json

import pytest

from tests.helpers import create_df, session_options, collect_sorted_tuples
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tillsight.llm import warc
from tillsight.llm.derivatives import derive_records
from tillsight.llm.html_text import parse_page

PAGE_HTML = (
    '<!DOCTYPE html><HTML lang=fr><head><title>Thé &amp; co</title><meta name="a" content="b > c">'
    '<script>var p = "</p><a href=no>";</script></head><body><!-- <p>hidden --><h1>Thé</h1>'
    "<p>One\n<b>bo</b>ld&nbsp;line, 1 < 2<br><a title='x' href=\"/next?a=1&amp;b\">Next</a>"
)
EXPECTED_TEXT = "Thé\nOne bold line, 1 < 2\nNext"


def response(
    record_number, payload, http_headers="Content-Type: text/html", warc_type="response"
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", f"<urn:test:{record_number}>"),
        ("WARC-Target-URI", f"https://example.org/{record_number}"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Block-Digest", warc.digest(block)),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
    ]
    return warc.build_record(headers, block)


def create_records_df(spark, records):
    return create_df(spark, [(record,) for record in records], "record binary")


def test_derived_records_reference_source_and_preserve_headers(spark):
    source = response(
        1, PAGE_HTML.encode(), "Content-Type: text/html\r\nVia: a\r\nVia: b\r\n  folded"
    )
    rows = derive_records(create_records_df(spark, [source])).collect()
    conversion, metadata = (warc.Message.parse(row.record) for row in rows)
    original = warc.Message.parse(source)
    for row, record in zip(rows, (conversion, metadata)):
        fields = record.fields()
        assert fields["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert (
            fields["warc-block-digest"] == row.block_digest == warc.digest(record.body)
        )
        assert int(fields["content-length"]) == len(record.body)
        for name in ("warc-date", "warc-target-uri"):
            assert fields[name] == original.fields()[name]
        for part in ("block", "payload"):
            assert (
                fields[f"source-{part}-digest"]
                == original.fields()[f"warc-{part}-digest"]
            )

    metadata_json = json.loads(metadata.body)
    assert conversion.body.decode() == EXPECTED_TEXT
    assert (
        metadata_json["conversion"]["record_id"]
        == rows[0].record_id
        != rows[1].record_id
    )
    assert list(map(tuple, metadata_json["warc_headers"])) == original.headers
    assert metadata_json["http_headers"][1:] == [["Via", "a"], ["Via", "b folded"]]
    assert metadata_json["digests_match"] == {"block": True, "payload": True}
    assert metadata_json["html"] == {
        "title": "Thé & co",
        "language": "fr",
        "metas": [{"name": "a", "content": "b > c"}],
        "links": [{"tag": "a", "url": "/next?a=1&b"}],
    }


def test_handles_encoded_edge_case_and_corrupt_responses(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    sources = [
        response(0, chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"),
        response(1, "<meta charset=latin-1>Thé".encode("latin-1")),
        response(2, b"<b>\xff", "Content-Type: text/plain; charset=nonsense"),
        response(3, b""),
        response(4, LONG_TEXT.encode()),
        response(5, b"\x89PNG", "Content-Type: image/png"),
        response(6, b"not packed", "Content-Encoding: gzip"),
        response(7, b"cut short")[:-6],
        response(8, b"right").replace(b"right", b"wrong"),
        response(9, b"", warc_type="request"),
    ]
    records_df = create_records_df(spark, [*sources, sources[3], None, b"", b"junk"])
    rows = derive_records(with_conflicting_columns(records_df)).collect()
    texts = [
        warc.Message.parse(r.record).body.decode()
        for r in rows
        if r.warc_type == "conversion"
    ]
    assert texts == [
        EXPECTED_TEXT,
        "Thé",
        "<b>\N{REPLACEMENT CHARACTER}",
        "",
        LONG_TEXT,
        "cut",
        "wrong",
        "",
    ]
    assert [row.problem for row in rows if row.warc_type != "conversion"] == [
        *[None] * 6,
        *(
            "undecodable",
            "truncated",
            "digest_mismatch",
            None,
            "malformed",
            "malformed",
        ),
    ]
    assert rows[6:8] == rows[-4:-2]


@pytest.mark.parametrize("streamed", [True, False])
@pytest.mark.parametrize("compress", [True, False])
def test_archives_round_trip_losslessly(spark, tmp_path, compress, streamed):
    nested = response(1, b"\r\n\r\n" + response(2, bytes(range(256))) + b"\r\n\r\n")
    source_df = create_records_df(
        spark, [nested, response(3, PAGE_HTML.encode()), None]
    )
    records_df = source_df.union(derive_records(source_df).select("record"))
    archive_dir = str(tmp_path / "crawl #1, 100%")
    warc.write_archives(records_df, archive_dir, compress, records_per_file=2)
    reloaded_df = warc.read_archives(spark, archive_dir, streamed)
    assert collect_sorted_tuples(reloaded_df, "record") == collect_sorted_tuples(
        records_df.dropna()
    )


@pytest.mark.parametrize("streamed", [True, False])
def test_reads_truncated_archive_with_per_record_gzip(spark, tmp_path, streamed):
    sources = [response(number, b"page") for number in range(3)]
    members = b"".join(gzip.compress(source + b"\r\n\r\n") for source in sources)
    (tmp_path / "crawl.warc.gz").write_bytes(members[:-150])
    rows = warc.read_archives(spark, str(tmp_path), streamed).collect()
    assert [row.record for row in rows] == [*sources[:2], b""]


def test_streaming_reads_file_exceeding_binary_file_max_length(spark, tmp_path):
    source = response(1, bytes(2**20))
    (tmp_path / "crawl.warc").write_bytes((source + b"\r\n\r\n") * 10)
    with session_options(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        rows = warc.read_archives(spark, str(tmp_path), streamed=True).collect()
    assert [row.record == source for row in rows] == [True] * 10


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(create_records_df(spark, []), str(tmp_path / "out"))
    assert (
        collect_sorted_tuples(
            derive_records(warc.read_archives(spark, str(tmp_path / "out")))
        )
        == []
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a href="', "<script ", "<!--", "<title>", "'\""]
)
def test_unclosed_markup_is_scanned_once(piece):
    assert parse_page("kept<p>" + piece * 200_000).text.startswith("kept")
