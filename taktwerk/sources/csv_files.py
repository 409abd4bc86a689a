"""CSV reading and writing in the common dialect: header row, doubled quotes and no trimming.

Encodings such as CP932 cannot represent most Unicode characters. Cells that contain such a
character are percent-encoded with the prefix ``UTF-8''``, as in RFC 8187, and decoded on read, so
the round trip is lossless.
"""

import codecs
import io
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taktwerk.functions.names import quoted
from taktwerk.runtime.filesystem import escape_glob, replacing
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.runtime.task_files import resolve_filesystem
from taktwerk.sources.line_files import write_line_files

MAX_RECORDS_PER_FILE = 5_000_000

# Maps Python codec names to JVM charset names where they differ. The JVM's "cp932" is an IBM
# code page that corrupts characters such as circled digits.
_JVM_CHARSETS = {"cp932": "windows-31j", "utf-8": "UTF-8", "utf-8-sig": "UTF-8"}

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Empty cells are always null. A nullValue sentinel that no file contains keeps "" an empty string.
_NO_NULL_TEXT = "\uffffnull\uffff"

_ESCAPE_MARK = "UTF-8''"


def resolve_jvm_charset(spark: SparkSession, encoding: str) -> str:
    """Return the JVM charset name, enabling legacy charsets on the session unless it is UTF-8."""
    charset = _JVM_CHARSETS.get(codecs.lookup(encoding).name, encoding)
    if charset != "UTF-8":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return charset


def string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with one string column per name."""
    return StructType([StructField(name, StringType()) for name in names])


def csv_reader(spark: SparkSession, encoding: str = "utf-8") -> DataFrameReader:
    """Return a CSV reader that parses an empty cell as null and ``""`` as an empty string."""
    return spark.read.options(
        **_DIALECT,
        encoding=resolve_jvm_charset(spark, encoding),
        nullValue=_NO_NULL_TEXT,
    )


class CsvFiles:
    """Reader for a CSV file or folder.

    With ``multi_line``, cells may span lines, but files are not splittable. The parser's automatic
    line ending detection would also normalize line endings inside cells, so tasks inspect each
    file's first line instead, and LF and CRLF files are read separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoding: str = "utf-8",
        multi_line: bool = True,
    ) -> None:
        self._spark, self._encoding = spark, encoding
        self._groups: list[tuple[dict, list[str]]] = [({}, [str(path)])]
        if multi_line:
            file_groups = _group_files_by_line_ending(spark, str(path)) or {"\n": []}
            self._groups = [
                (
                    {"multiLine": True, "lineSep": line_ending},
                    paths if len(file_groups) > 1 else [str(path)],
                )
                for line_ending, paths in file_groups.items()
            ]

    def read(
        self,
        schema: StructType | str | None = None,
        extra_columns: Sequence[Column] = (),
        **options,
    ) -> DataFrame:
        """Read all records and append ``extra_columns``, which may reference file metadata."""
        dfs = (
            csv_reader(self._spark, self._encoding)
            .options(**group_options, **options)
            .csv(paths, schema)
            for group_options, paths in self._groups
        )
        return reduce(
            DataFrame.unionByName, (df.select("*", *extra_columns) for df in dfs)
        )


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    schema: StructType | str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or folder whose quoted cells may span lines. A byte-order mark is skipped.

    Without a schema, column names come from the header and all columns are strings unless
    ``infer_types`` is set, in which case ``NA`` is parsed as null. The read fails if a file's
    header does not match the schema.
    """
    options = {"inferSchema": True, "nullValue": "NA"} if infer_types else {}
    df = CsvFiles(spark, path, encoding).read(schema, enforceSchema=False, **options)
    if _is_unicode_encoding(encoding):
        return df
    return df.withColumns(
        {name: unescape_cell(F.col(quoted(name))) for name in _get_string_columns(df)}
    )


def write_csv(
    df: DataFrame,
    folder: str,
    encoding: str = "utf-8",
    partition_by: Sequence[str] = (),
    append: bool = False,
    single_line: bool = False,
    grouped: bool = False,
) -> None:
    """Overwrite or append to a folder of CSV part files, each with a header row.

    If ``df`` is sorted, reading the part files in name order preserves that order. With
    ``single_line``, cells containing line breaks are also escaped, which makes the files
    splittable. Set ``grouped`` if each task's rows are sorted by the ``partition_by`` columns,
    which must then be integers or strings. This writes many small files much faster, but only
    applies when overwriting a folder on a mounted file system.
    """
    charset = resolve_jvm_charset(df.sparkSession, encoding)
    encodable_chars = (
        None
        if _is_unicode_encoding(encoding)
        else _get_encodable_characters(df.sparkSession, charset)
    )
    if encodable_chars and not set("".join(df.columns)) <= set(encodable_chars):
        raise ValueError(f"the header {df.columns} cannot be written in {encoding}")
    if encodable_chars or single_line:
        string_columns = [
            name for name in _get_string_columns(df) if name not in partition_by
        ]
        df = df.withColumns(
            {
                c: _escape_cell(F.col(quoted(c)), encodable_chars, single_line)
                for c in string_columns
            }
        )
    writer = df.write.partitionBy(*partition_by).options(
        **_DIALECT, encoding=charset, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    if append:
        writer.csv(str(folder), mode="append")
        return
    with replacing(df.sparkSession, folder) as staging_path:
        if grouped and staging_path.startswith("file:"):
            _write_grouped(df, staging_path, charset, partition_by)
        else:
            writer.csv(staging_path)


def unescape_cell(cell: Column) -> Column:
    """Percent-decode a cell that has the escape prefix, leaving other values unchanged."""
    encoded = F.when(
        cell.startswith(_ESCAPE_MARK), F.substr(cell, F.lit(len(_ESCAPE_MARK) + 1))
    )
    return F.coalesce(F.try_url_decode(encoded), cell)


def _write_grouped(
    df: DataFrame, folder: str, charset: str, partition_by: Sequence[str]
) -> None:
    def encode_line(cells: Iterable[Column]) -> Column:
        record = F.to_csv(F.struct(*cells), _DIALECT)
        return F.encode(F.concat(record, F.lit("\n")), charset).alias("line")

    data_columns = [name for name in df.columns if name not in partition_by]
    single_row_df = create_local_dataframe(df.sparkSession, [(0,)], "id int")
    header = bytes(
        single_row_df.select(encode_line(map(F.lit, data_columns))).first().line
    )
    lines_df = df.select(
        *map(quoted, partition_by),
        encode_line(F.col(quoted(name)) for name in data_columns),
    )
    write_line_files(lines_df, folder, header, MAX_RECORDS_PER_FILE)


def _escape_cell(
    cell: Column, encodable_chars: str | None, single_line: bool
) -> Column:
    needs_escape = cell.startswith(_ESCAPE_MARK)
    if single_line:
        needs_escape |= cell.contains("\n") | cell.contains("\r")
    if encodable_chars:
        is_ascii = F.octet_length(cell) == F.length(cell)
        needs_escape |= ~is_ascii & (F.translate(cell, encodable_chars, "") != "")
    return F.when(
        needs_escape, F.concat(F.lit(_ESCAPE_MARK), F.url_encode(cell))
    ).otherwise(cell)


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    def detect_line_ending(location: str) -> str:
        filesystem, file_path = resolve_filesystem(location)
        with io.BufferedReader(filesystem.open_input_stream(file_path)) as stream:
            first_line = io.TextIOWrapper(stream, "latin-1", newline="").readline()
        return first_line[len(first_line.rstrip("\r\n")) :] or "\n"

    def add_line_ending_column(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "line_end", [*map(detect_line_ending, batch["path"].to_pylist())]
            )

    path_rows = [(unquote(uri),) for uri in spark.read.text(path).inputFiles()]
    paths_df = create_local_dataframe(spark, path_rows, "path string")
    file_groups = {}
    for file_path, line_ending in paths_df.mapInArrow(
        add_line_ending_column, "path string, line_end string"
    ).collect():
        file_groups.setdefault(line_ending, []).append(escape_glob(file_path))
    return file_groups


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _is_unicode_encoding(encoding: str) -> bool:
    return codecs.lookup(encoding).name.startswith("utf")


@cache
def _get_encodable_characters(spark: SparkSession, charset: str) -> str:
    """Return the Basic Multilingual Plane characters that round-trip through the JVM charset."""
    bmp_chars = "".join(
        chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000
    )
    jvm_charset = getattr(spark._jvm, "java.nio.charset.Charset").forName(charset)
    round_tripped = jvm_charset.decode(jvm_charset.encode(bmp_chars)).toString()
    return "".join(
        char for char, decoded in zip(bmp_chars, round_tripped) if char == decoded
    )
