"""Column expressions for arrays and text spans, using only built-in Spark functions."""

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted

_UTF32_BOM = b"\x00\x00\xfe\xff"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    text = F.col(quoted(name)).cast("string")
    # Referencing the column twice prevents an upstream expression from being inlined here. Spark
    # cannot plan a Python UDF whose argument contains nested lambdas.
    return F.when(text.isNull(), "").otherwise(text)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal that the optimiser parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas, so an array indexed within
    ``transform`` would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive scan of an integer array with ``combine`` (prefix sums by default).

    The stride doubles on each pass, so n values take O(n log n) steps.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(initial: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(exponents, initial, scan_step)

    return bind(values.cast("array<int>"), scan)


def prefix_max_ends(ends: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(F.array_prepend(ends, 0), F.greatest)


def gaps_between(starts: Column, ends: Column, length: Column) -> Column:
    """Return the ``(start, end)`` intervals of ``[0, length)`` not covered by any span.

    The spans must be sorted by start and may overlap. The leading and trailing gaps are included
    even if they are empty.
    """
    candidate_gaps = F.zip_with(
        prefix_max_ends(ends),
        F.array_append(starts, length),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )

    def drop_empty_inner_gaps(gaps: Column) -> Column:
        last = F.size(gaps) - 1
        return F.filter(
            gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == last)
        )

    return bind(candidate_gaps, drop_empty_inner_gaps)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of overlapping or adjacent spans in the text with a single marker.

    ``spans`` holds structs with ``start`` and ``end`` in code points, sorted by start. If there
    are no spans, the text is returned unchanged, even if it is null.
    """

    # UTF-32 allows constant-time indexing, whereas UTF-8 is scanned from the start for each gap.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = F.substring(
            utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), gap_bytes), "UTF-32")

    gaps = gaps_between(spans["start"], spans["end"], F.length(text))
    segments = bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(gaps, lambda g: extract_gap(utf32, g)),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, marker)).otherwise(text)
