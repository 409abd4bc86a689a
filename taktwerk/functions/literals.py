"""Python values as constants in expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string_literal(text: str) -> str:
    """SQL for a string, whatever characters it holds and however the session reads escapes."""
    return f"string(X'{text.encode().hex()}')"


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """An array constant, sent to the JVM in one piece rather than in one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
