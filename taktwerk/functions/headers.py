"""Parse compound measurement headers such as ``a_b_c_d - <machine>_<item>|<category> - val``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header separators in replacement order, the default for headers without an item
# ("measured value"), and the marker that identifies pass/fail columns ("OK/NG information").
SEPARATORS = (" - ", "||", "|")
DEFAULT_ITEM = "測定値"
VERDICT_MARKER = "OK/NG情報"

_TOKENS_WITHOUT_ITEM = 7
_MACHINE_INDEX = 4


def parse_header(
    fullname: Column, default_item: str = DEFAULT_ITEM
) -> dict[str, Column]:
    """Extract ``machine``, ``item`` and ``category`` from a header; missing tokens become null.

    Underscores are also delimiters, so an underscore inside a name shifts the following tokens.
    """
    for separator in SEPARATORS:
        fullname = F.replace(fullname, F.lit(separator), F.lit("_"))
    tokens = F.split(F.regexp_replace(fullname, r"_\z", ""), "_")
    machine, second, third = (
        F.get(tokens, _MACHINE_INDEX + offset) for offset in range(3)
    )
    has_item = F.size(tokens) != _TOKENS_WITHOUT_ITEM
    return {
        "machine": machine,
        "item": F.when(has_item, second).otherwise(default_item),
        "category": F.when(has_item, third).otherwise(second),
    }
