"""Tests for WARC round trips and for assembling captures from other crawlers' archive layouts."""

import gzip
import hashlib
from collections import Counter

from larder.llm.queries import archived_pages
from larder.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(
    record_type: str, record_id: str, *concurrent_ids: str, refers_to: str = ""
) -> bytes:
    """Build a synthetic WARC record with a short record ID."""
    headers = [
        f"WARC-Type: {record_type}",
        f"warc-record-id:\r\n {record_id}",
        *(f"WARC-Concurrent-To: {target_id}" for target_id in concurrent_ids),
    ]
    headers += [f"WARC-Refers-To: {refers_to}"] * bool(refers_to)
    return "\r\n".join(
        ["WARC/1.0", *headers, "Content-Length: 4", "", "body", "", ""]
    ).encode()


def read_files(spark, folder, contents):
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return read_records(
        table(
            spark,
            [(None,), *((str(folder / name),) for name in contents)],
            "path string",
        )
    )


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    common_html = "<p>common</p>" * 100
    pages = [
        (1, "http://a.test/1", large_html),
        (5, None, large_html),
        (3, "http://a.test/3", large_html),
        (None, "", large_html),
    ]
    pages += [(6, "http://a.test", small_html), (7, "http://a.test", small_html)]
    pages += [(8, "no url\r\nWARC-Type: x", None), (9, "u", "")]
    pages += [
        (10, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (11, "u", "long " * 2_000_000),
        (12, "u", "y" * 2000),
    ] * 2
    pages += [(i, "http://hot.test/", common_html) for i in range(100, 400)]
    with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = {large_html: 5, common_html: 399}.get(html, page_id)
        dedup_result = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_result
        ] += 1
    assert (
        Counter(row[:5] for row in archived_pages(spark, str(tmp_path)).collect())
        == expected
    )


def test_capture_nests_request_response_and_metadata(spark, tmp_path):
    archives = write_archives(
        table(spark, [(4, "http://a.test/x y?q=1", "<b>é</b>")], PAGES_SCHEMA),
        str(tmp_path),
    )
    (capture,) = assemble_captures(read_records(archives)).collect()
    assert (capture.response.url, capture.response.payload.decode()) == (
        "http://a.test/x%20y?q=1",
        "<b>é</b>",
    )
    assert [(request.http_line, request.fields) for request in capture.requests] == [
        ("GET /x%20y?q=1 HTTP/1.1", [("host", "a.test")])
    ]
    assert [metadata.fields for metadata in capture.metadata] == [[("page-id", "4")]]
    assert gzip.decompress(next(tmp_path.glob("*.warc.gz")).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo"
    )


def test_resolves_record_references_bidirectionally_across_files(spark, tmp_path):
    first_warc = (
        record("response", "a")
        + record("metadata", "a3", "a2")
        + record("request", "b2")
        + record("warcinfo", "i")
    )
    second_warc = record("request", "a2", "a") + record(
        "revisit", "b", "b2", refers_to="a"
    )
    second_warc += record("metadata", "m", "b", "a")
    second_warc += record("request", "lost", "missing") + record(
        "revisit", "c", refers_to="missing"
    )
    records = read_files(
        spark, tmp_path, {"1.warc": first_warc, "2.warc.gz": gzip.compress(second_warc)}
    )
    captures = resolve_revisits(assemble_captures(records)).selectExpr(
        "capture_id",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
        "original.response.record_id",
    )
    assert sorted(map(tuple, captures.collect())) == [
        ("a", "response", ["a2"], ["a3", "m"], None),
        ("b", "revisit", ["b2"], [], "a"),
        ("c", "revisit", [], [], None),
        ("lost", None, ["lost"], [], None),
    ]


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # The archives are intentionally truncated or corrupted.
    intact = gzip.compress(record("response", "a"))
    truncated = gzip.compress(record("response", "b"))[:30]
    contents = {
        "1.warc.gz": intact + truncated,
        "2.warc": record("response", "c")[:-6],
        "3.warc": b"noise",
        "4.warc": b"",
    }
    records = read_files(spark, tmp_path, contents).collect()
    assert Counter(row.record_type for row in records) == {"response": 1, "damaged": 3}


def test_empty_input_produces_no_captures(spark, tmp_path):
    archives = write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert resolve_revisits(assemble_captures(read_records(archives))).collect() == []
