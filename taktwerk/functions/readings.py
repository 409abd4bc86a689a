"""Classify measurement values as missing, numeric or non-numeric text.

Null, NaN, and strings that are empty or ``NA`` after trimming spaces are missing. Any other string
is numeric if, after trimming, it is an ASCII decimal with an optional sign, decimal point and
exponent. This is stricter than Spark's cast, which also accepts ``1d`` and ``Infinity``.

Expressions are returned as SQL strings because the tables are wide, and parsing one expression is
much cheaper than building a tree of ``Column`` objects.
"""

from taktwerk.functions.names import quoted

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def is_numeric(data_type: str) -> bool:
    """Return whether a ``DataFrame.dtypes`` type string is a numeric type."""
    return data_type.partition("(")[0] in _NUMERIC_TYPES


def without_nan(column_name: str, data_type: str) -> str:
    """Return SQL that replaces NaN with null, preserving the column's type."""
    if data_type not in ("float", "double"):
        return quoted(column_name)
    return f"if(isnan({quoted(column_name)}), NULL, {quoted(column_name)})"


def parse_number(column_name: str, data_type: str) -> str:
    """Return SQL that casts a column to double, with null for missing or non-numeric values."""
    if is_numeric(data_type):
        return f"double({without_nan(column_name, data_type)})"
    string_expr = f"string({quoted(column_name)})"
    return f"if({string_expr} RLIKE r'{_DECIMAL_PATTERN}', double({string_expr}), NULL)"


def is_text_present(column_name: str) -> str:
    """Return a SQL predicate that is true for non-missing strings, whether numeric or not."""
    return f"coalesce(trim({quoted(column_name)}), '') NOT IN ('', 'NA')"
