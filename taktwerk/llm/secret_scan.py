"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Three regexes match well-known secret formats. Any other long run of key characters is flagged if
the Markov models in :mod:`taktwerk.llm.markov` score it as far more likely to be random than an
identifier.

========== ==================================================================================
``assign`` A value of at least 6 characters assigned to a key like ``password`` or ``api_key``.
``access`` An access key id: ``AKIA`` followed by at least 16 uppercase letters or digits.
``hex``    A run of at least 24 lowercase hexadecimal digits.
``random`` A model-flagged run of at least 16 key characters, not contained in a regex span.
========== ==================================================================================
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.llm.columns import (
    bind,
    nested_literal,
    prefix_max_ends,
    replace_spans,
    prefix_scan,
    text_or_empty,
)
from taktwerk.llm.markov import RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_KINDS = (*PATTERN_KINDS, MODEL_KIND)
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_KEY_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
_MIN_DISTINCT_CHARS = 6
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"
_MIN_LOG_RATIO = 12.0


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = _MIN_LOG_RATIO,
    text: str = "text",
    output: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add an ``output`` column listing each text's secrets as ``(kind, start, end)`` spans.

    Offsets are zero-based, in code points, and end-exclusive. An assignment's span covers only its
    value or, with ``whole_matches``, runs from the key name to the end of the value. Spans of the
    same kind never overlap, but spans of different kinds may. They are sorted by start, then by
    kind in the order of the module docstring. The models flag a candidate that scores at least
    ``min_log_ratio``, unless it is a plain number or has fewer than six distinct characters, like
    the placeholder ``xxxx...``.

    Null and empty texts produce an empty array, and long texts are not truncated. All rows,
    including duplicates, and all columns are preserved. An existing ``output`` column is replaced.
    """
    spans = _detect_secrets(text_or_empty(text), model, min_log_ratio, whole_matches)
    return docs.withColumn(output, spans)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = _MIN_LOG_RATIO,
    text: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``marker``, merging overlapping secrets into one replacement.

    All rows and columns are preserved. Nulls and texts without secrets are unchanged.
    """
    spans = _detect_secrets(text_or_empty(text), model, min_log_ratio)
    redacted = bind(
        spans, lambda findings: replace_spans(F.col(quoted(text)), findings, marker)
    )
    return docs.withColumn(text, redacted)


def _detect_secrets(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    whole_matches: bool = False,
) -> Column:
    def has_min_length(value: Column) -> Column:
        return F.length(value) >= _MIN_ASSIGNED_CHARS

    def looks_random(match: Column) -> Column:
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(match, ""))) >= _MIN_DISTINCT_CHARS
        )
        return (
            match.rlike("[A-Za-z]")
            & (model.log_ratio(match) >= min_log_ratio)
            & has_enough_distinct
        )

    spans = F.concat(
        _find_pattern_spans(
            text,
            "assign",
            _ASSIGNMENT_PATTERN,
            has_min_length,
            group=2,
            whole_matches=whole_matches,
        ),
        _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", _HEX_PATTERN),
        _find_pattern_spans(text, MODEL_KIND, _KEY_CANDIDATE_PATTERN, looks_random),
    )
    return F.transform(bind(F.sort_array(spans), _deduplicate_findings), _with_kind)


def _with_kind(span: Column) -> Column:
    kind = F.lit(list(_KINDS))[span["rank"]]
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
    group: int = 0,
    whole_matches: bool = False,
) -> Column:
    """Return the span of ``group`` in each leftmost match where it satisfies ``predicate``.

    The capture group must end where the match ends. With ``whole_matches``, the predicate still
    applies to the group, but the span covers the full match.

    Spark returns matches without their offsets, so offsets are derived from the lengths of the
    matches and the gaps between them. The text is only split if it contains a secret.
    """

    def evaluate_match(match: Column) -> Column:
        secret = F.regexp_extract(match, pattern, group) if group else match
        lengths = F.length(match).alias("length"), F.length(secret).alias(
            "secret_length"
        )
        return F.struct(*lengths, predicate(secret).alias("accepted"))

    def build_span(match: Column, end: Column) -> Column:
        rank = F.lit(_KINDS.index(kind)).alias("rank")
        length = match["length" if whole_matches else "secret_length"]
        span_struct = F.struct((end - length).alias("start"), rank, end.alias("end"))
        return F.when(match["accepted"], span_struct)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = F.array_compact(
            F.zip_with(matches, prefix_scan(end_deltas), build_span)
        )
        any_accepted = F.array_contains(matches["accepted"], True)
        return F.when(any_accepted, spans).otherwise(nested_literal([], _SPANS_TYPE))

    return bind(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_match),
        locate_matches,
    )


def _deduplicate_findings(spans: Column) -> Column:
    """Drop model-detected spans that are contained in a regex-detected span."""

    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["rank"] < len(PATTERN_KINDS))
            | (span["end"] > max_ends[i]),
        )

    return F.when(
        F.size(spans) > 1, bind(prefix_max_ends(spans["end"]), drop_contained)
    ).otherwise(spans)
