import random
import re
from itertools import pairwise

import pytest

from taktwerk.llm.license_templates import (
    APACHE_HEADER,
    DEFAULT_TEMPLATES,
    MIT_TEXT,
    Template,
)
from taktwerk.llm.licenses import scan_licenses
from taktwerk.llm.queries import document_licenses
from tests.compare import physical_plan, table_to_rows, run_sql
from tests.llm.corpora import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def extract_bigrams(text):
    text = text.lower().replace("licence", "license").replace("https", "http")
    return list(pairwise(re.findall(r"[^\W_]+", text)))


def bigrams(text):
    return set(extract_bigrams(text))


def find_window_matches(text, templates, threshold):
    """Yield sliding-window matches for all templates after pairwise non-maximum suppression."""
    text_bigrams = extract_bigrams(text)
    candidates = []
    for name, template_text in templates:
        template_bigrams, window_size = bigrams(template_text), len(
            extract_bigrams(template_text)
        )
        for start in (
            position
            for position, bigram in enumerate(text_bigrams)
            if bigram in template_bigrams
        ):
            positions = set(range(start, min(start + window_size, len(text_bigrams))))
            window_bigrams = {text_bigrams[position] for position in positions}
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= threshold:
                candidates.append(((-dice, -window_size, name, start), positions))
    for rank, positions in candidates:
        if not any(
            other_rank < rank and 2 * len(positions & other_positions) > len(positions)
            for other_rank, other_positions in candidates
        ):
            yield rank[2], -rank[0]


def brute_force_license_matches(text, templates, threshold):
    """Match every passage and window against every template without pruning."""
    split_patterns = (r"\n[^\w\n]*\n", r"[\r\n]", r"[.!?]\s|[\r\n]")
    compiled_templates = [
        (name, bigrams(template_text)) for name, template_text in templates
    ]
    best_scores = {}
    for passage_bigrams in map(
        bigrams,
        {
            text,
            *(
                passage
                for pattern in split_patterns
                for passage in re.split(pattern, text)
            ),
        },
    ):
        dice, name = min(
            (-2 * len(passage_bigrams & t) / (len(passage_bigrams) + len(t)), name)
            for name, t in compiled_templates
        )
        if -dice >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -dice)
    for name, dice in find_window_matches(text, templates, threshold):
        best_scores[name] = max(best_scores.get(name, 0), dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def collect_license_matches(spark, texts, *args):
    rows = scan_licenses(create_documents_df(spark, texts), *args).collect()
    return [[tuple(match) for match in row.licenses] for row in rows]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(3)

    def add_noise(text):
        words = [word for word in text.split(" ") if rng.random() > 0.04]
        return " ".join(
            words + generate_text(rng.random(), rng.choice([0, 0, 1, 3])).split()
        )

    texts = [
        rng.choice(["\n", "\n\n", ". "]).join(
            [
                generate_text(n, 20),
                *(add_noise(t.text) for t in rng.choices(DEFAULT_TEMPLATES[:n], k=2)),
            ]
        )
        for n in range(1, 120, 2)
    ]
    expected = [
        brute_force_license_matches(text, DEFAULT_TEMPLATES, threshold)
        for text in texts
    ]
    assert sum(map(bool, expected)) > 10
    assert (
        collect_license_matches(spark, texts, DEFAULT_TEMPLATES, threshold) == expected
    )


def test_detects_full_licenses_headers_and_notices_in_long_texts(spark):
    header = "\n".join(f"# {line}" for line in APACHE_HEADER.splitlines())
    cases = {
        f"MIT License\n\nCopyright (c) 2001 A. Person\n{MIT_TEXT}": ["MIT"],
        f"{header}\n\nimport os\n{generate_text(1, 500)}": ["Apache-2.0"],
        f"{generate_text(2, 50_000)}\nRELEASED under the MIT licence!": ["MIT"],
        f"{generate_text(3, 30)}. Licensed under CC BY-NC 4.0. {generate_text(4, 30)}": [
            "CC-BY-NC-4.0"
        ],
        "Released under the MIT License.\nAll rights reserved.": [
            "All-Rights-Reserved",
            "MIT",
        ],
        "The rights of all were reserved under the terms of the license.": [],
    }
    matches_per_doc = collect_license_matches(spark, list(cases))
    assert [[name for name, _ in matches] for matches in matches_per_doc] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "border, paragraph_break", [("\n\n", "\n\n"), (" ", "\n\n"), (" ", "\n")]
)
def test_template_embedded_in_long_text_matches_only_its_license(
    spark, border, paragraph_break
):
    template_texts = [
        t.text.strip().replace("\n\n", paragraph_break) for t in DEFAULT_TEMPLATES
    ]
    texts = [
        border.join([generate_text(1, 400), template_text, generate_text(2, 400)])
        for template_text in template_texts
    ]
    assert collect_license_matches(spark, texts) == [
        [(t.license, 1.0)] for t in DEFAULT_TEMPLATES
    ]


def test_detects_adjacent_licenses_without_delimiters(spark):
    concatenated_templates = " ".join(
        word for t in DEFAULT_TEMPLATES for word in t.text.split()
    )
    repeated_notices = (
        "all rights reserved " * 20_000 + "released under the MIT license"
    )
    assert collect_license_matches(
        spark, [concatenated_templates, repeated_notices]
    ) == [
        sorted({(t.license, 1.0) for t in DEFAULT_TEMPLATES}),
        [("All-Rights-Reserved", 1.0), ("MIT", 1.0)],
    ]


def test_breaks_ties_by_license_name(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "Free, for all"),
        Template("C", "x"),
    ]
    assert collect_license_matches(spark, ["free for all", "x"], templates) == [
        [("A", 1.0)],
        [],
    ]


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    texts = [None, "", "word", "All rights reserved", "All rights reserved"]
    result_df = scan_licenses(
        with_clashing_columns(create_documents_df(spark, texts, [0, None, 2, 3, 3]))
    )
    rows = result_df.collect()
    assert [len(row.licenses) for row in rows] == [0, 0, 0, 1, 1]
    assert all(map(keeps_clashing_columns, rows))
    assert collect_license_matches(spark, []) == [] and collect_license_matches(
        spark, ["a b"], []
    ) == [[]]


def test_document_licenses_query_matches_corpus_notices(spark, data_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    expected = {
        doc_id: ",".join(name for name, notice in notices.items() if notice in text)
        for doc_id, text in table_to_rows(
            run_sql(data_dir, "SELECT doc_id, text FROM documents")
        )
    }
    result_df = document_licenses(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    assert dict(table_to_rows(result_df.select("doc_id", "licenses"))) == expected
