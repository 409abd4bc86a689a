"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a whole table.

The tables are ``documents (doc_id, text, lang)``, ``benchmark (item_id, text)``,
``embeddings (vec_id, embedding)`` and ``pages (page_id, url, html)``. For operators with large
output, the query returns counts and digests that can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.llm.decontamination import find_overlaps
from taktwerk.llm.language_id import LanguageModel
from taktwerk.llm.licenses import scan_licenses
from taktwerk.llm.markov import RandomnessModel, generate_training_samples
from taktwerk.llm.neighbours import VantageIndex
from taktwerk.llm.packing import chunk_documents, pack
from taktwerk.llm.secret_scan import PATTERN_KINDS, find_secrets
from taktwerk.llm.simhash import find_near_duplicate_groups
from taktwerk.llm.token_files import read_token_files, write_token_files
from taktwerk.llm.tokenization import TextEncoder
from taktwerk.llm.warc import records_to_pages, write_warc
from taktwerk.llm.warc_chain import read_records
from taktwerk.runtime.scratch import new_scratch_path
from taktwerk.sources.tables import read_table_parallelized, read_table


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, matching word 10-grams or whole shorter items."""
    docs = _read_documents(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark")
    overlap = F.col("overlap")
    return find_overlaps(docs, items).select(
        "doc_id",
        overlap["n_words"].cast("bigint").alias("n_words"),
        overlap["n_hit"].cast("bigint").alias("n_hit"),
        F.size(overlap["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(overlap["item_ids"], ","), 256).alias("items_sha256"),
        (overlap["n_hit"] > 0).alias("contaminated"),
        overlap["longest_match"].alias("longest_match"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VantageIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, its Dice coefficient and all detected licenses."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join(F.sort_array("licenses.license"), ",").alias("licenses"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pattern match counts and digest, and all ``kind:start:end`` spans, per document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    model = RandomnessModel.fit(generate_training_samples(docs))
    return find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token checksum and its placement in a 1024-token sequence."""
    chunks = chunk_documents(
        _read_documents(spark, data_dir), TextEncoder.from_file(spark)
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return model.predict(_read_documents(spark, data_dir)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token files and return their locations, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, TextEncoder.from_file(spark))
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files and return payload sizes, digests and record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return records_to_pages(read_records(spark, output_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallelized(spark, data_dir, "documents")
