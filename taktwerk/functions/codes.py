"""Hierarchical category code parsing and alphabetic page labels for master lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALPHABET_SIZE = 26
_MAX_LETTERS = 9
_FIRST_SURROGATE = 0xD800


def parse_code_levels(code: Column) -> dict[str, Column]:
    """Split a code into three level ids: its first two, next two and *last* two characters."""
    return {
        "large_id": F.substring(code, 1, 2),
        "medium_id": F.substring(code, 3, 2),
        "small_id": F.right(code, F.lit(2)),
    }


def doubled_label(page_no: str) -> Column:
    """Label pages A to Z, then AA for pages 27 to 52, BB for 53 to 78, and so on through Unicode.

    The labels are not unique, but existing consumers of the master lists expect them. The
    expression raises an error after about 1.4 million pages, when it reaches the surrogate range.
    """
    code_point = f"{ord('A') - 1} + ({page_no} - 1) div {_ALPHABET_SIZE}"
    # ``char`` wraps around at 256, so the character is decoded from its code point instead.
    letter = f"decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32')"
    label = f"if({page_no} <= {_ALPHABET_SIZE}, char({ord('A') - 1} + {page_no}), repeat({letter}, 2))"
    overflow_error = F.raise_error(
        "there are too many pages for doubled labels; use style='spreadsheet'"
    )
    return F.when(F.expr(code_point) >= _FIRST_SURROGATE, overflow_error).otherwise(
        F.expr(label)
    )


def spreadsheet_label(page_no: str) -> Column:
    """Return a unique page label in spreadsheet column style: A to Z, AA, AB and so on."""
    letters = []
    for position in reversed(range(_MAX_LETTERS)):
        first_page = sum(_ALPHABET_SIZE**power for power in range(position + 1))
        index = f"({page_no} - {first_page}) div {_ALPHABET_SIZE**position} % {_ALPHABET_SIZE}"
        letters.append(f"if({page_no} >= {first_page}, char({ord('A')} + {index}), '')")
    return F.expr(f"concat({', '.join(letters)})")


PAGE_LABELS = {"doubled": doubled_label, "spreadsheet": spreadsheet_label}
