"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages but the last preserve the input columns and
update ``n_chars`` where the text has changed. Empty input produces empty output.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.llm.decontamination import remove_overlaps
from taktwerk.llm.frames import unique_column_name
from taktwerk.llm.language_id import UNDETERMINED, LanguageModel
from taktwerk.llm.markov import RandomnessModel, generate_training_samples
from taktwerk.llm.packing import chunk_documents, pack
from taktwerk.llm.secret_scan import redact_secrets
from taktwerk.llm.simhash import SimHashConfig, drop_near_duplicates
from taktwerk.llm.tokenization import TextEncoder
from taktwerk.runtime.scratch import new_scratch_path
from taktwerk.sources.tables import read_table_parallelized, read_table

SEQUENCE_TOKENS = 1024


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents that match no known language.

    Rows whose text is null or has no letters are dropped; a null ``lang`` is allowed. If ``lang``
    is null in every row there are no training labels, so every text containing a letter is kept.
    """
    model = LanguageModel.fit(docs)
    if model.languages == (UNDETERMINED,):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return model.keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark and drop mostly contaminated documents."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _transform_texts(docs, lambda df: remove_overlaps(df, benchmark_df))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a redaction marker. No rows are dropped."""
    model = RandomnessModel.fit(generate_training_samples(docs))
    return _transform_texts(docs, lambda df: redact_secrets(df, model))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks_df = chunk_documents(docs, TextEncoder.from_file(spark), SEQUENCE_TOKENS)
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet under ``folder`` and read back by the next stage.
    ``folder`` defaults to a new path in the shared scratch directory.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_table_parallelized(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and recompute ``n_chars`` for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_length_col = unique_column_name(docs, "length_before")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )
