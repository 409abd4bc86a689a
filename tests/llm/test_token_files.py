import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from taktwerk.llm.elias_fano import EliasFano, encode
from taktwerk.llm.queries import stored_token_ids
from taktwerk.llm.token_files import TokenFile, read_token_files, write_token_files
from taktwerk.llm.tokenization import TextEncoder
from taktwerk.runtime.session import temporary_settings
from tests.compare import assert_same_rows, table_to_rows, run_sql
from tests.llm.corpora import create_documents_df, generate_text, with_clashing_columns


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("universe", [1, 100, 10**7, 2**64])
def test_elias_fano_decodes_arbitrary_slices(count, universe):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(universe, size=count, dtype=np.uint64))
    encoded = EliasFano(encode(values))
    assert len(encoded) == count and list(encoded.values(0, count)) == list(values)
    for start, stop in np.sort(rng.integers(count + 1, size=(30, 2))).tolist():
        assert list(encoded.values(start, stop)) == list(values[start:stop])
    with pytest.raises(IndexError):
        encoded[count]


def test_elias_fano_meets_size_bound_and_rejects_unsorted_input():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, size=100_000))
    assert 8 * len(encode(offsets)) / len(offsets) < math.log2(1000) + 2.2
    with pytest.raises(ValueError):
        encode(offsets[::-1])


@pytest.mark.parametrize("n_ranges", [1, 4])
def test_edge_case_documents_round_trip_in_id_order(
    spark, tmp_path, encoder, plain_ids, n_ranges
):
    rows = [
        (-(2**63), None),
        (-1, ""),
        *[(4, "twin")] * 30,
        (7, generate_text(1, 40_000)),
    ]
    rows += [
        *((n, generate_text(n, n)) for n in range(10, 40)),
        (2**63 - 1, "é😀"),
        (None, "no id"),
    ]
    ids, texts = zip(*reversed(rows))
    docs_df = with_clashing_columns(create_documents_df(spark, texts, ids))
    write_token_files(docs_df, str(tmp_path), encoder, n_ranges=n_ranges)

    doc_tokens = [plain_ids(text) for _, text in rows]
    offsets = np.cumsum([0, *map(len, doc_tokens)]).tolist()
    expected = [
        (row[0], offset, len(tokens), tokens.tobytes())
        for row, offset, tokens in zip(rows, offsets, doc_tokens)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    expected_in_range = [row for row in expected if row[0] in range(4, 21)]
    assert_same_rows(
        read_token_files(spark, str(tmp_path), id_range=(4, 20)), expected_in_range
    )


@pytest.mark.parametrize("end_id, width", [(2, "<u2"), (70_000, "<u4")])
def test_token_file_supports_random_access_and_memory_mapping(
    spark, tmp_path, encoder, end_id, width
):
    docs_df = create_documents_df(spark, ["a", "b c", "d"])
    write_token_files(
        docs_df, str(tmp_path), TextEncoder(encoder.definition, end_id), n_ranges=1
    )
    (path,) = tmp_path.glob("*.bin")
    file = TokenFile(pa.memory_map(str(path)))
    assert len(file) == 3 and file[1].tolist() == [65, 269, end_id]
    assert np.memmap(path, width, "r", shape=5).tolist() == [
        64,
        end_id,
        65,
        269,
        end_id,
    ]
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(path.read_bytes()[1:]))


def test_large_range_is_split_into_bounded_size_files(
    spark, tmp_path, encoder, plain_ids
):
    rows = [
        *((n, generate_text(n, 30)) for n in range(40)),
        *[(None, generate_text(40, 30))] * 9,
    ]
    ids, texts = zip(*rows)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        docs_df = create_documents_df(spark, texts, ids)
        write_token_files(docs_df, str(tmp_path), encoder, n_ranges=2, file_tokens=200)

    doc_tokens = [plain_ids(text) for text in texts]
    offsets = np.cumsum([0, *map(len, doc_tokens)]).tolist()
    expected = [
        (doc_id, offset, len(tokens), tokens.tobytes())
        for doc_id, offset, tokens in zip(ids, offsets, doc_tokens)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    assert_same_rows(
        read_token_files(spark, str(tmp_path), id_range=(7, 29)), expected[7:30]
    )
    files = [
        TokenFile(pa.memory_map(str(path))) for path in sorted(tmp_path.glob("*.bin"))
    ]
    assert max(map(len, files)) <= 4
    tokens_in_file_order = [
        file[i].tolist() for file in files for i in range(len(file))
    ]
    assert tokens_in_file_order == [tokens.tolist() for tokens in doc_tokens]


def test_writes_empty_input_and_rejects_existing_output(spark, tmp_path, encoder):
    write_token_files(create_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, ["a"]), str(tmp_path), encoder)


def test_query_matches_reference_tokenizer(spark, data_dir, plain_ids):
    expected, offset = [], 0
    for doc_id, text in table_to_rows(
        run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    ):
        tokens = plain_ids(text)
        expected.append((doc_id, offset, len(tokens), zlib.crc32(tokens)))
        offset += len(tokens)
    assert_same_rows(stored_token_ids(spark, data_dir), expected)
