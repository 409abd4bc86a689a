"""License detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

For bigram sets A and B the coefficient is 2 |intersection(A, B)| / (|A| + |B|). To reach a
threshold t, the intersection, and therefore the smaller set, must be at least t / (2 - t) times the
size of the larger set. This bound prunes candidates in two stages without false negatives: each
document keeps only the templates it shares enough bigrams with, and each of its passages is
compared only with templates of a compatible size.

A license may not align with passage boundaries, so each candidate template is also compared with
sliding windows of the same length that start at one of its bigrams.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktwerk.llm.columns import bind, nested_literal, text_or_empty
from taktwerk.llm.license_templates import DEFAULT_TEMPLATES, Template

# Spelling variants that are normalized before matching.
_CANONICAL_SPELLINGS = {"licence": "license", "https": "http"}

# Delimiters for paragraphs (a line without words), lines and sentences.
_PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*+\n", r"[\r\n]", r"[.!?]\s|[\r\n]")

_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>, telling: array<string>, length: int>>"
_MATCHES_TYPE = "array<struct<license: string, dice: double>>"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
    text: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add an ``output`` column of ``(license, dice)`` matches, sorted by descending score.

    Templates are compared with the full text, each paragraph, line and sentence, and sliding
    windows of the template's length. Case and punctuation are ignored, so a notice is detected
    regardless of the text's length or layout. A passage matches its best template if the score
    reaches ``threshold``. A window that reaches it is suppressed if a higher-scoring window, or a
    longer one with the same score, covers more than half of it; this prevents closely related
    licenses from being reported too. Each license is listed once, with its highest score. Ties are
    broken by license name. No shuffle is required.

    Null texts and texts with fewer than two words produce an empty array. All rows, including
    duplicates, and all columns are preserved, except that an existing ``output`` is replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie within (0, 1]")
    min_ratio = threshold / (2 - threshold) - _EPSILON
    doc_text = text_or_empty(text)

    def find_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            passage_bigrams = F.array_distinct(_extract_bigrams(passage))
            return bind(
                passage_bigrams,
                lambda bigrams: _find_best_template(bigrams, candidates, min_ratio),
            )

        passages = F.concat(
            F.array(doc_text),
            *(F.split(doc_text, pattern) for pattern in _PASSAGE_BREAKS),
        )
        passage_matches = F.transform(F.array_distinct(passages), match_passage)
        window_matches = _find_window_matches(
            _extract_bigrams(doc_text), candidates, threshold, min_ratio
        )
        matches = F.concat(
            _filter_by_threshold(passage_matches, threshold), window_matches
        )
        ranked = bind(F.sort_array(matches), _deduplicate_by_license)
        return F.when(F.size(candidates) > 0, ranked).otherwise(
            nested_literal([], _MATCHES_TYPE)
        )

    candidates = _find_candidate_templates(
        doc_text, _compile_templates(templates, min_ratio), min_ratio
    )
    return docs.withColumn(output, bind(candidates, find_matches))


def _compile_templates(templates: Sequence[Template], min_ratio: float) -> list[dict]:
    """Precompute the distinct bigrams and the prefix filter for each template.

    ``telling`` is a prefix of the bigrams long enough that any match must contain at least one of
    them. ``length`` is the number of bigrams including duplicates.
    """
    compiled = []
    for license_name, text in templates:
        text = text.lower()
        for variant, canonical in _CANONICAL_SPELLINGS.items():
            text = text.replace(variant, canonical)
        pairs = [" ".join(pair) for pair in pairwise(re.findall(r"[^\W_]+", text))]
        if bigrams := sorted(set(pairs), key=lambda bigram: (-len(bigram), bigram)):
            prefix = bigrams[: int(len(bigrams) * (1 - min_ratio)) + 1]
            compiled.append(
                dict(
                    license=license_name,
                    bigrams=bigrams,
                    telling=prefix,
                    length=len(pairs),
                )
            )
    return compiled


def _extract_bigrams(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
        )

    return bind(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), to_bigrams)


def _find_candidate_templates(
    text: Column, templates: list[dict], min_ratio: float
) -> Column:
    """Return the templates that share enough bigrams with the full text."""

    def distinct_bigrams(field: str) -> Column:
        return nested_literal(
            sorted({bigram for t in templates for bigram in t[field]}), "array<string>"
        )

    def filter_by_overlap(shared_bigrams: Column) -> Column:
        return F.filter(
            nested_literal(templates, _TEMPLATES_TYPE),
            lambda t: _intersection_size(t["bigrams"], shared_bigrams)
            >= min_ratio * F.size(t["bigrams"]),
        )

    def select_candidates(bigrams: Column) -> Column:
        candidates = bind(
            F.array_intersect(bigrams, distinct_bigrams("bigrams")), filter_by_overlap
        )
        passes_prefix_filter = F.arrays_overlap(bigrams, distinct_bigrams("telling"))
        return F.when(passes_prefix_filter, candidates).otherwise(
            nested_literal([], _TEMPLATES_TYPE)
        )

    return bind(_extract_bigrams(text), select_candidates)


def _find_best_template(bigrams: Column, templates: Column, min_ratio: float) -> Column:
    """Return ``(negated_dice, license)`` for the best template of a compatible size, or null."""
    size = F.size(bigrams)

    def has_compatible_size(template: Column) -> Column:
        return F.size(template["bigrams"]).between(size * min_ratio, size / min_ratio)

    def score_template(template: Column) -> Column:
        dice = _dice_coefficient(bigrams, template["bigrams"])
        return F.struct(
            (-dice).alias("negated_dice"), template["license"].alias("license")
        )

    return F.array_min(
        F.transform(F.filter(templates, has_compatible_size), score_template)
    )


def _find_window_matches(
    bigrams: Column, templates: Column, threshold: float, min_ratio: float
) -> Column:
    """Return ``(negated_dice, license)`` for each window left after non-maximum suppression."""

    def suppresses(other: Column, window: Column) -> Column:
        overlap = F.least(other["end"], window["end"]) - F.greatest(
            other["start"], window["start"]
        )
        return (2 * overlap > window["end"] - window["start"]) & (other < window)

    def drop_suppressed(windows: Column, others: Column) -> Column:
        return F.filter(
            windows,
            lambda window: ~F.exists(others, lambda other: suppresses(other, window)),
        )

    def suppress_overlaps(by_start: Column, radius: Column) -> Column:
        # Start offsets strictly increase, so overlapping windows are at most ``radius`` entries
        # apart and the cost stays linear.
        def filter_windows(windows: Column, i: Column) -> Column:
            nearby = F.flatten(
                F.slice(by_start, F.greatest(i - radius, F.lit(0)) + 1, 2 * radius + 1)
            )
            return bind(nearby, lambda others: drop_suppressed(windows, others))

        return F.flatten(F.transform(by_start, filter_windows))

    def to_match(window: Column) -> Column:
        return F.struct(
            *(window[name].alias(name) for name in ("negated_dice", "license"))
        )

    candidates = bind(
        bigrams,
        lambda values: _find_candidate_windows(values, templates, threshold, min_ratio),
    )
    max_length = F.array_max(templates["length"])
    selected = bind(
        candidates,
        lambda by_start: bind(
            max_length, lambda radius: suppress_overlaps(by_start, radius)
        ),
    )
    return F.transform(selected, to_match)


def _find_candidate_windows(
    bigrams: Column, templates: Column, threshold: float, min_ratio: float
) -> Column:
    """Return the windows that reach the threshold, grouped by start offset.

    The struct fields are ordered so that better matches sort first.
    """

    def score_window(start: Column, template: Column) -> Column:
        window_bigrams = F.array_distinct(
            F.slice(bigrams, start + 1, template["length"])
        )
        return F.struct(
            bind(
                window_bigrams,
                lambda window: -_dice_coefficient(window, template["bigrams"]),
            ).alias("negated_dice"),
            (-template["length"]).alias("negated_length"),
            template["license"].alias("license"),
            start.alias("start"),
            F.least(start + template["length"], F.size(bigrams)).alias("end"),
        )

    def find_start_offsets(shared_bigrams: Column) -> Column:
        offsets = F.transform(
            bigrams,
            lambda bigram, i: F.when(F.array_contains(shared_bigrams, bigram), i),
        )
        return F.filter(offsets, lambda offset: offset.isNotNull())

    def build_windows(starts: Column) -> Column:
        def match_at_offset(start: Column, i: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                min_overlap = F.ceil(min_ratio * F.size(template["bigrams"])).cast(
                    "int"
                )
                has_min_overlap = (
                    F.get(starts, i + min_overlap - 1) < start + template["length"]
                )
                return has_min_overlap & F.array_contains(
                    template["bigrams"], bigrams[start]
                )

            windows = F.transform(
                F.filter(templates, is_candidate), lambda t: score_window(start, t)
            )
            return _filter_by_threshold(windows, threshold)

        return F.filter(
            F.transform(starts, match_at_offset), lambda windows: F.size(windows) > 0
        )

    shared_bigrams = F.array_intersect(bigrams, F.flatten(templates["bigrams"]))
    return bind(bind(shared_bigrams, find_start_offsets), build_windows)


def _filter_by_threshold(matches: Column, threshold: float) -> Column:
    return F.filter(
        matches, lambda match: -match["negated_dice"] >= threshold - _EPSILON
    )


def _deduplicate_by_license(ranked: Column) -> Column:
    def get_best_match(name: Column) -> Column:
        best = F.element_at(
            ranked, F.array_position(ranked["license"], name).cast("int")
        )
        return F.struct(name.alias("license"), (-best["negated_dice"]).alias("dice"))

    return F.transform(F.array_distinct(ranked["license"]), get_best_match)


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * _intersection_size(left, right) / (F.size(left) + F.size(right))


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right))
