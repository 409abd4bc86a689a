"""All keys and passwords in this module are fake test data."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from taktwerk.llm.markov import ALPHABET, RandomnessModel, generate_training_samples
from taktwerk.llm.queries import document_secrets
from taktwerk.llm.secret_scan import find_secrets, redact_secrets
from taktwerk.runtime.session import create_local_dataframe
from tests.compare import assert_same_rows, physical_plan, table_to_rows, run_sql
from tests.llm.corpora import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)

FAKE_SECRET = "q7Zx9KvB2mWt4YpL8dRf6HsJ"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
# Each entry is (secret kind, regex, capture group, minimum length of that group).
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_pattern_spans(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secret_spans(spark, texts, model):
    rows = find_secrets(create_documents_df(spark, texts), model).collect()
    return [[tuple(span) for span in row.secrets] for row in rows]


def create_labelled_samples_df(spark, rows):
    return create_local_dataframe(spark, rows, "sample string, is_random boolean")


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = create_documents_df(
        spark, [None, "", *(generate_text(n, 100) for n in range(20))]
    )
    return RandomnessModel.fit(
        generate_training_samples(with_clashing_columns(corpus_df))
    )


def test_pattern_spans_match_regex_reference(spark, model):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "😀",
        "é",
        "\n",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "abc", "x.y/z"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=n)) for n in [*range(300), 100_000]]
    texts += ["token=token = abcdefgh", f"token=AKIA{'0' * 30}", None]
    all_spans = collect_secret_spans(spark, texts, model)
    pattern_spans = [
        [span for span in spans if span[0] != "random"] for spans in all_spans
    ]
    assert pattern_spans == [reference_pattern_spans(text) for text in texts]


def test_log_ratio_matches_smoothed_markov_likelihoods(spark):
    rows = [
        ("ab", True),
        ("aa", False),
        ("a", False),
        (None, True),
        ("", True),
        ("zz", None),
    ]
    fitted_model = RandomnessModel.fit(
        create_labelled_samples_df(spark, rows), smoothing=1
    )
    n_states = len(ALPHABET) + 1
    random_likelihood = 2 / (1 + n_states) * 2 / (1 + n_states)
    non_random_likelihood = 3 / (2 + n_states) * 1 / (1 + n_states)
    log_ratio = spark.range(1).select(fitted_model.log_ratio(F.lit("ab"))).first()[0]
    assert log_ratio == pytest.approx(
        math.log(random_likelihood / non_random_likelihood), abs=1e-3
    )


def test_flags_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(7)
    base32 = string.ascii_uppercase + "234567"
    alphabets = [ALPHABET, string.ascii_letters, base32, string.hexdigits]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 50
    ]
    identifiers = """
        getElementsByTagName XMLHttpRequestUpload internationalization DEFAULT_MAX_POOL_SIZE
        src/main/resources/logback convert_utf8_to_utf16 Donaudampfschifffahrt 4111111111111111
        news/2019/how-to-bake-bread ArrayIndexOutOfBoundsException ----------------------
        0000000000000000 aaaaaaaaaaaaaaaaaaaaaaa Chapter_Twelve_Appendix
    """.split()
    identifiers += [generate_text(n, 8).replace(" ", "") for n in range(100, 150)]
    flagged = [
        bool(spans) for spans in collect_secret_spans(spark, keys + identifiers, model)
    ]
    assert sum(flagged[: len(keys)]) >= 0.98 * len(keys)
    assert [
        name
        for name, is_flagged in zip(identifiers, flagged[len(keys) :])
        if is_flagged
    ] == []


def test_model_only_adds_spans_missed_by_patterns(spark, model):
    (spans,) = collect_secret_spans(
        spark, [f"token={FAKE_SECRET} and {FAKE_SECRET}"], model
    )
    assert spans == [("assign", 6, 30), ("random", 35, 59)]


def test_redaction_preserves_rows_columns_and_clean_text(spark, model):
    texts = [f"é {FAKE_SECRET}.", f"secret: {'a1' * 15} ok", "plain", "plain", "", None]
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts, [0, None, 2, 2, 3, 4])
    )
    rows = redact_secrets(docs_df, model).collect()
    assert [row.text for row in rows] == [
        "é [REDACTED].",
        "secret: [REDACTED] ok",
        *texts[2:],
    ]
    assert all(map(keeps_clashing_columns, rows))


def test_finds_no_secrets_with_empty_input_or_degenerate_model(spark, model):
    assert collect_secret_spans(spark, [], model) == []
    for rows in ([], [(FAKE_SECRET, True)]):
        assert collect_secret_spans(
            spark,
            [FAKE_SECRET],
            RandomnessModel.fit(create_labelled_samples_df(spark, rows)),
        ) == [[]]


def test_query_matches_regex_reference_without_udfs_or_shuffles(spark, data_dir):
    expected = []
    for doc_id, text in table_to_rows(
        run_sql(data_dir, "SELECT doc_id, text FROM documents")
    ):
        spans = reference_pattern_spans(text, whole_matches=True)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = document_secrets(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    assert_same_rows(result_df, expected)


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    fragments = [
        "token",
        "PASSWD",
        "ApiKey",
        "toKen",
        "apı_key",
        "=",
        " : ",
        "'",
        '"',
        "\t",
    ]
    fragments += [
        "\0",
        "\r\n",
        "\x85",
        "﻿",
        "é",
        "😀",
        "AKIA",
        "01234567",
        "abcdef",
        "ab",
    ]
    rng = random.Random(8)
    texts = [f'😀 my_token = "{"0a" * 12}" secret=short', None, ""]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(0, 2000, 10)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(document_secrets(spark, str(tmp_path)).collect())
    assert rows[0].spans == "assign:5:38,hex:14:38"
    for row, text in zip(rows, texts, strict=True):
        spans = reference_pattern_spans(text, whole_matches=True)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
