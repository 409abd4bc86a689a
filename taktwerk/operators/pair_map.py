"""Mapping from each motion to its start and end signals."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import require_columns
from taktwerk.operators.lookup import fits_broadcast, lookup
from taktwerk.runtime.session import create_local_dataframe

START, END = "X", "Y"

_INCOMPLETE_ROW_MESSAGE = "the pair map has a row without name, x or y"
_ROLE_BYTES = 64


@dataclass(frozen=True)
class PairMap:
    """Rows of ``(name, x, y)``: a rising edge on ``x`` starts the motion and one on ``y`` ends it.

    Rows are not deduplicated, so a duplicate row doubles the motion's events. Pass small mappings
    directly, or use :meth:`from_frame` for a DataFrame of any size.
    """

    rows: tuple[tuple[str, str, str], ...] = ()

    def __post_init__(self) -> None:
        if any(None in row for row in self.rows):
            raise ValueError(_INCOMPLETE_ROW_MESSAGE)

    @staticmethod
    def from_frame(mapping_df: DataFrame) -> "PairMap":
        """Validate and size a mapping table, collecting only one row per distinct signal."""
        require_columns(mapping_df, ("name", "x", "y"), "the pair map")
        roles = _unpivot_pair_map(mapping_df)
        n_bytes = f"sum({_ROLE_BYTES}L + octet_length(name) + octet_length(signal)) AS n_bytes"
        incomplete = "bool_or(name IS NULL OR signal IS NULL) AS incomplete"
        signal_stats = (
            roles.groupBy("signal").agg(F.expr(n_bytes), F.expr(incomplete)).collect()
        )
        if any(row.incomplete for row in signal_stats):
            raise ValueError(_INCOMPLETE_ROW_MESSAGE)
        names = tuple(row.signal for row in signal_stats)
        return _TableBackedPairMap(
            table=roles, names=names, n_bytes=sum(row.n_bytes for row in signal_stats)
        )

    @property
    def signals(self) -> list[str]:
        """The distinct start and end signals, sorted."""
        return sorted({signal for _, x, y in self.rows for signal in (x, y)})

    def with_signals_renamed(self, rename: Callable[[str], str]) -> "PairMap":
        """Return a copy with the signals renamed to match the samples' level columns."""
        return PairMap(tuple((name, rename(x), rename(y)) for name, x, y in self.rows))

    def roles(self, spark: SparkSession) -> DataFrame:
        """Unpivot the map to ``(name, signal, io)``, preserving duplicates."""
        return _unpivot_pair_map(
            create_local_dataframe(spark, self.rows, "name string, x string, y string")
        )

    def size_in_memory(self) -> int:
        """Estimate the size of :meth:`roles` in bytes."""
        return sum(2 * (_ROLE_BYTES + len("".join(row).encode())) for row in self.rows)


@dataclass(frozen=True, kw_only=True)
class _TableBackedPairMap(PairMap):
    """A pair map backed by a DataFrame whose rows are not collected to the driver."""

    table: DataFrame
    names: tuple[str, ...]
    n_bytes: int

    @property
    def signals(self) -> list[str]:
        return sorted(self.names)

    def with_signals_renamed(self, rename: Callable[[str], str]) -> PairMap:
        names = tuple(map(rename, self.names))
        rename_map = F.map_from_arrays(array_literal(self.names), array_literal(names))
        table = self.table.withColumn("signal", rename_map[F.col("signal")])
        return replace(self, table=table, names=names)

    def roles(self, spark: SparkSession) -> DataFrame:
        return self.table

    def size_in_memory(self) -> int:
        return self.n_bytes


def edges_to_events(edges: DataFrame, pair_map: PairMap) -> DataFrame:
    """Convert each rising edge to one ``(name, io)`` event per role its signal has in the map."""
    roles = pair_map.roles(edges.sparkSession)
    if fits_broadcast(edges.sparkSession, pair_map.size_in_memory()):
        return edges.join(F.broadcast(roles), "signal").drop("signal")
    return lookup(edges, roles, ["signal"], "inner").drop("signal")


def _unpivot_pair_map(mapping_df: DataFrame) -> DataFrame:
    stack_expr = f"stack(2, string(x), '{START}', string(y), '{END}') AS (signal, io)"
    return mapping_df.selectExpr("string(name) AS name", stack_expr)
