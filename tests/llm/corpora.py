"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.runtime.session import create_local_dataframe

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_NAMES = """
    overlap latest_overlap language stays piece_key place rank key size fingerprint label root ids
    origin block content x x_1 a.b c`d
""".split()


def create_documents_df(spark, texts, doc_ids=None) -> DataFrame:
    rows = list(zip(range(len(texts)) if doc_ids is None else doc_ids, texts))
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def keeps_clashing_columns(row, but=()) -> bool:
    return all(row[name] == name for name in CLASHING_NAMES if name not in but)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ne ku la so pi de ga"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_choices = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
