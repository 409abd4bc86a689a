"""All pages and corrupt archives in this module are synthetic test data."""

import gzip
import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from taktwerk.llm.queries import archived_pages
from taktwerk.llm.queries_sql import ARCHIVED_PAGES
from taktwerk.llm.warc import records_to_pages, resolve_revisits, write_warc
from taktwerk.llm.warc_chain import find_exit_offsets, read_records
from taktwerk.llm.warc_records import ArchiveRange, serialize_record
from taktwerk.operators.lookup import BROADCAST_LIMIT_SETTING
from taktwerk.runtime.scratch import materialize
from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from tests.compare import assert_matches_sql, assert_same_rows, table_to_rows
from tests.llm.corpora import generate_text, with_clashing_columns


def create_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def resource(block, gzip_level=None):
    return serialize_record({"WARC-Type": "resource"}, block, gzip_level)


def test_pointer_jumping_finds_exit_offset_of_each_chain():
    offsets = np.array([0, 5, 10, 12, 20, 30])
    successors = np.array([10, 12, 20, 13, 30, 99])
    assert find_exit_offsets(offsets, successors).tolist() == [99, 13, 99, 13, 99, 99]


def test_ignores_records_embedded_in_payloads_across_byte_ranges(spark, tmp_path):
    expected = []
    # Gzip level 0 stores bytes uncompressed, so embedded members remain visible to the scanner.
    for name, level in (("plain.warc", None), ("stored.warc.gz", 0)):
        embedded_record = resource(b"decoy", level)
        blocks = [
            b"first",
            embedded_record * 25,
            b"",
            b"WARC/1.1\r\n\x1f\x8b\x08",
            embedded_record[:-4],
            b"last",
        ] * 2
        records = [resource(block, level) for block in blocks]
        content = b"".join(records)
        (tmp_path / name).write_bytes(content)
        full_range = ArchiveRange(
            pa.BufferReader(content), 0, len(content), level is not None
        )
        assert len(list(full_range.candidates())) >= len(records) + 50
        offsets = accumulate(map(len, records), initial=0)
        expected += [
            (f"file:{tmp_path / name}", *record) for record in zip(offsets, blocks)
        ]
    (tmp_path / "empty.warc").touch()
    records = read_records(spark, str(tmp_path), range_bytes=400)
    assert_same_rows(records.select("path", "offset", "block"), expected)


def test_parses_long_and_folded_headers_from_other_writers():
    uri = "x" * 20_000
    header = f"WARC/1.0\r\nwarc-target-uri: {uri}\r\nNote: one\r\n two\r\nCONTENT-LENGTH:2\r\n\r\n"
    uncompressed = header.encode() + b"ok\r\n\r\n"
    for content in (uncompressed, gzip.compress(uncompressed)):
        record = ArchiveRange(
            pa.BufferReader(content), 0, 1, content != uncompressed
        ).record_at(0)
        fields = {"warc-target-uri": uri, "note": "one two", "content-length": "2"}
        assert record == (fields, b"ok", len(content))


def test_corrupt_archive_raises_unless_strict_is_disabled(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(resource(b"a", 6) + resource(b"b", 6)[:-3])
    (tmp_path / "gap.warc").write_bytes(
        resource(b"c") + b"?" * 60 + resource(b"unreachable")
    )
    records_df = read_records(spark, str(tmp_path), range_bytes=100, strict=False)
    assert_same_rows(records_df.select("block"), [(b"a",), (b"c",)])
    with pytest.raises(PythonException, match="no whole record at byte"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("gzip_level, broadcast_limit", [(1, "1000000"), (None, "0")])
def test_edge_case_pages_round_trip_with_revisits_resolved(
    spark, tmp_path, gzip_level, broadcast_limit
):
    repeated_html = "é" * 500
    small_html = "x" * 999
    large_html = generate_text(1, 100_000)
    rows = [(n, "http://a.example/\r\n x", repeated_html, 30) for n in range(-2, 20)]
    rows += [
        (30, "u", repeated_html, None),
        (30, "u", repeated_html, None),
        (None, "u", repeated_html, None),
    ]
    rows += [(40, None, None, None), (41, "u", "", None), (42, "u", large_html, None)]
    rows += [(50, "u", small_html, None), (51, "u", small_html, None)]
    rows += [(52, "u", "\r\n\r\nWARC/1.1\r\n", None)]
    pages_df = with_clashing_columns(create_pages_df(spark, [row[:3] for row in rows]))
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert write_warc(pages_df, str(tmp_path), gzip_level=gzip_level) == len(rows)
    loaded_df = materialize(records_to_pages(read_records(spark, str(tmp_path))))

    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (page_id, record_type, refers_to, payload, len(payload), digest)
        )
    assert_same_rows(resolve_revisits(loaded_df).drop("url"), expected)
    assert loaded_df.filter("record_type = 'revisit' AND payload IS NOT NULL").isEmpty()
    expected_urls = {"http://a.example/%0D%0A%20x", "u", "about:blank"}
    assert {url for (url,) in table_to_rows(loaded_df.select("url"))} == expected_urls


def test_writes_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)) == 0
    assert records_to_pages(read_records(spark, str(tmp_path))).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, []), str(tmp_path))


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(archived_pages(spark, data_dir), data_dir, ARCHIVED_PAGES)
