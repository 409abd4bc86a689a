"""Quote and validate dynamic column names, and sanitize motion names for use in paths."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Windows forbids in file names, and the placeholder for blank names.
INVALID_FILENAME_CHARS = '\\/:*?"<>|'
BLANK_NAME = "noname"

_TRIM_WHITESPACE_PATTERN = r"(?U)\A\s+|\s+\z"


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def not_null_predicate(columns: Iterable[str]) -> str:
    """Build a SQL not-null filter on ``columns``. Unlike ``dropna``, it supports pushdown."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"


def require_columns(df: DataFrame, columns: Sequence[str], dataset_name: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns`` (case-sensitive)."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def sanitize_filename(name: Column) -> Column:
    """Trim whitespace and replace characters that are invalid in file names with ``_``."""
    stripped = F.regexp_replace(name, _TRIM_WHITESPACE_PATTERN, "")
    sanitized = F.translate(
        stripped, INVALID_FILENAME_CHARS, "_" * len(INVALID_FILENAME_CHARS)
    )
    return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit(BLANK_NAME))
