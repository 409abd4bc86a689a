"""Migrate a running plant's state from the flat files of a legacy installation.

Each kind of state is either one file for a single machine, or a folder partitioned by
``machine_id=<id>/``. A missing or empty file is treated as empty state. The CSV files use the same
encoding as the logger files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.literals import sql_string_literal
from taktwerk.functions.times import plant_time_literal
from taktwerk.jobs.cycle_extraction import CycleJob
from taktwerk.jobs.file_intake import LEDGER
from taktwerk.jobs.signal_loads import initialize_cycle_state
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.resume import CycleState
from taktwerk.runtime.filesystem import FileSystem
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import CsvFiles, resolve_jvm_charset, unescape_cell
from taktwerk.sources.logger_lines import level_column, parse_level_sql
from taktwerk.sources.series_files import machine_id_from_path, parse_cell
from taktwerk.sources.state import StateStore


@dataclass(frozen=True)
class LegacyStateFiles:
    """Paths to the legacy installation's state files.

    Attributes:
        open_starts: CSV of ``Name, TIME, IO``. Starts with an unparseable timestamp are dropped.
        last_levels: CSV of ``TIME`` and the signals. Only the last row is used. Missing, empty
            or unparseable levels default to 0.
        processed_paths: JSON object whose ``processed_paths`` lists the files already ingested,
            as paths relative to the root of the logger folder.
    """

    open_starts: str
    last_levels: str
    processed_paths: str


def migrate_legacy_state(
    spark: SparkSession,
    job: CycleJob,
    pair_map: PairMap,
    legacy_files: LegacyStateFiles,
) -> bool:
    """Import the legacy state as the job's run 1, so that the next run resumes from it.

    Returns False without making changes if the job already has state.
    """
    store = StateStore(spark, job.state_dir)
    if store.version:
        return False
    encoding = job.source.encoding
    update = store.begin()
    levels_df = _read_last_levels(
        spark, legacy_files.last_levels, pair_map.signals, encoding
    )
    # Repeat each row to fill the debounce window, so an already-high signal emits no new edge.
    last_samples_df = levels_df.withColumns(
        {
            "run_no": F.lit(1),
            "file_no": F.lit(0).cast("bigint"),
            "ts": plant_time_literal("1970-01-01"),
        }
    ).withColumn("line_no", F.explode(F.sequence(F.lit(1), F.lit(job.rules.debounce))))
    starts_df = read_open_starts(spark, legacy_files.open_starts, encoding)
    initialize_cycle_state(update, CycleState(last_samples_df, starts_df))
    update.append(
        LEDGER,
        _read_paths(spark, legacy_files.processed_paths).withColumn("run_no", F.lit(1)),
    )
    update.commit()
    return True


def read_open_starts(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read files of ``Name, TIME, IO`` as ``(machine_id, name, x_time)``, repeats kept."""
    if not FileSystem(spark, path).exists(path):
        return create_local_dataframe(
            spark, [], "machine_id bigint, name string, x_time timestamp_ntz"
        )
    raw_df = CsvFiles(spark, path, encoding).read(
        "Name string, TIME string, IO string",
        [machine_id_from_path().alias("id")],
        enforceSchema=False,
    )
    starts_df = raw_df.select(
        F.col("id").alias("machine_id"),
        F.coalesce(unescape_cell(F.col("Name")), F.lit("")).alias("name"),
        parse_cell(F.col("TIME"), "timestamp_ntz").alias("x_time"),
    )
    return starts_df.filter("x_time IS NOT NULL")


def _read_last_levels(
    spark: SparkSession, path: str, signals: Sequence[str], encoding: str
) -> DataFrame:
    files_df = _read(
        spark, spark.read.format("text").option("wholetext", True), path, "bytes string"
    )
    text = F.decode(F.col("bytes").cast("binary"), resolve_jvm_charset(spark, encoding))
    lines = F.array_remove(F.split(text, r"\r?\n|\A\uFEFF"), "")
    cell_exprs = (
        f"get(cells, int(array_position(names, {sql_string_literal(s)})) - 1)"
        for s in signals
    )
    level_exprs = (
        f"{parse_level_sql(cell)} AS {level_column(signal)}"
        for cell, signal in zip(cell_exprs, signals)
    )
    return (
        files_df.withColumn("lines", lines)
        .filter("size(lines) > 1")
        .withColumn("names", F.expr("split(lines[0], ',')"))
        .withColumn("cells", F.expr("split(element_at(lines, -1), ',')"))
        .selectExpr("machine_id", *level_exprs)
    )


def _read_paths(spark: SparkSession, path: str) -> DataFrame:
    # Fail on malformed JSON: treating it as an empty list would re-ingest every file.
    reader = spark.read.format("json").options(multiLine=True, mode="FAILFAST")
    raw_df = _read(spark, reader, path, "processed_paths array<string>")
    paths_df = raw_df.select(
        F.explode("processed_paths").alias("rel_path"), "machine_id"
    ).dropna()
    return paths_df.groupBy("rel_path").agg(F.min("machine_id").alias("machine_id"))


def _read(
    spark: SparkSession, reader: DataFrameReader, path: str, schema: str
) -> DataFrame:
    """Read a file or folder, adding a ``machine_id`` column derived from each file's path."""
    if not FileSystem(spark, path).exists(path):
        return create_local_dataframe(spark, [], f"{schema}, machine_id bigint")
    df = reader.schema(schema).option("recursiveFileLookup", True).load(str(path))
    return df.withColumn("machine_id", machine_id_from_path())
