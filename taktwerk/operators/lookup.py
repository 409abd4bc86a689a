"""Size-aware, skew-resistant joins between a fact table and a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.runtime.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.taktwerk.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_HOT_KEY_FRACTION = 0.001
_NUM_SALT_BUCKETS = 512


class LookupTable:
    """A reusable lookup table that is materialized and sized once, on construction.

    Within the broadcast limit it is broadcast, so the fact table is not shuffled. Above the limit
    both sides are shuffled, and hot keys (more than 0.1% of the fact rows) are salted to
    distribute them across tasks.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]) -> None:
        self.rows = materialize(table)
        self._on = list(on)
        self._fits = fits_broadcast(table.sparkSession, _estimate_size_bytes(self.rows))

    def join_to(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Run a ``left``, ``inner`` or ``anti`` join. Join keys must match in name and type."""
        fact_types = dict(facts.dtypes)
        table_types = dict(self.rows.dtypes)
        if any(fact_types[name] != table_types[name] for name in self._on):
            raise TypeError(
                f"the columns {self._on} must have the same types on both sides"
            )
        if self._fits:
            return facts.join(F.broadcast(self.rows), self._on, how)
        if facts.isStreaming:
            # A stream's hot keys are not known upfront; adaptive execution splits them per batch.
            return facts.join(self.rows.hint("merge"), self._on, how)
        return _salted_join(facts, self.rows, self._on, how)


def lookup(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a one-off lookup join; see :class:`LookupTable`."""
    return LookupTable(table, on).join_to(facts, how)


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is within the broadcast limit."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a flat table's size as a fixed cost per value plus string and binary lengths."""
    var_length_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    lengths = [f"coalesce(octet_length({quoted(name)}), 0)" for name in var_length_cols]
    row_bytes = " + ".join([f"{16 * (len(table.columns) + 1)}L", *lengths])
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _salted_join(
    facts: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*map(quoted, on))
    hot_keys = (
        facts.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    n_salts = F.when(key_hash.isin(hot_keys), _NUM_SALT_BUCKETS).otherwise(1)
    # The salt depends only on the row and its partition, so it is deterministic on task retry.
    hashable_cols = [
        quoted(name) for name, dtype in facts.dtypes if "map<" not in dtype
    ]
    row_hash = F.hash(*hashable_cols, F.spark_partition_id())
    salt_col = "salt" + "_" * max(map(len, [*facts.columns, *table.columns]))
    salted_facts = facts.withColumn(salt_col, F.pmod(row_hash, n_salts))
    salted_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(salted_table.hint("merge"), [*on, salt_col], how).drop(
        salt_col
    )
