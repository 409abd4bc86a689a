"""The conditional-frequency model: how often each level of a target occurs with each input.

With ``n_xy`` training rows at input x and level y, ``n_x`` at x, ``k`` levels and smoothing alpha,
p(y | x) = (n_xy + alpha) / (n_x + alpha * k). Inputs not seen in training fall back to the target's
marginal distribution, with the same smoothing.

The model consists of three count tables. Fitting is one aggregation, merging adds counts, and
scoring is a join, so neither the model nor the data has to fit in one process.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import quoted
from taktwerk.functions.readings import is_numeric
from taktwerk.operators.lookup import lookup
from taktwerk.operators.transforms import drop_incomplete_rows, nan_to_null
from taktwerk.runtime.scratch import materialize

_RESERVED_NAMES = {"target", "y", "n", "n_x", "n_y", "n_xy", "k", "p", "pred", "seen"}


@dataclass(frozen=True)
class ModelSpec:
    """The columns and smoothing that define a model.

    Attributes:
        inputs: The feature columns that make up x. Values match by exact equality.
        targets: The columns to predict. Rows missing any input or target are excluded from
            training. Levels share one column, which is a string if the targets mix string and
            numeric types.
        alpha: The additive smoothing pseudocount for every level.
        keys: Non-null grouping columns. A separate model is fitted for each group.
    """

    inputs: Sequence[str]
    targets: Sequence[str]
    alpha: float = 1.0
    keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in ("inputs", "targets", "keys"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not self.targets or len(set(self.targets)) < len(self.targets):
            raise ValueError("a model needs at least one target, and none twice")
        if self.alpha < 0:
            raise ValueError("the smoothing must not be negative")
        collisions = _RESERVED_NAMES.intersection([*self.inputs, *self.keys])
        if collisions:
            raise ValueError(
                f"the model's own tables use the name(s) {sorted(collisions)}"
            )

    @property
    def columns(self) -> list[str]:
        """The columns required for training."""
        return list(dict.fromkeys([*self.keys, *self.inputs, *self.targets]))

    @property
    def target_columns(self) -> list[str]:
        """The columns that identify one target of one model."""
        return [*self.keys, "target"]

    @property
    def point_columns(self) -> list[str]:
        """The columns that identify one conditional distribution."""
        return [*self.target_columns, *self.inputs]

    def smoothed(self, count: str, total: str, n_levels: str = "k") -> str:
        """Return a SQL expression for the smoothed ratio of ``count`` to ``total``."""
        alpha = f"{float(self.alpha)!r}D"
        return f"({count} + {alpha}) / ({total} + {alpha} * {n_levels})"


def compute_joint_counts(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compute the joint counts ``(*keys, target, *inputs, y, n_xy)`` of the training data."""
    complete_rows = drop_incomplete_rows(df, [*spec.inputs, *spec.targets])
    target_types = {dtype for name, dtype in df.dtypes if name in spec.targets}
    template = (
        "{}"
        if len(target_types) == 1 or all(map(is_numeric, target_types))
        else "string({})"
    )
    levels_sql = ", ".join(template.format(quoted(target)) for target in spec.targets)
    group_columns = [quoted(name) for name in (*spec.keys, *spec.inputs)]
    return (
        complete_rows.selectExpr(
            *group_columns, f"posexplode(array({levels_sql})) AS (_target_no, y)"
        )
        .groupBy(*group_columns, "_target_no", "y")
        .agg(F.expr("count(*) AS n_xy"))
        .withColumn("target", F.get(array_literal(spec.targets), F.col("_target_no")))
        .select(*map(quoted, spec.point_columns), "y", "n_xy")
    )


@dataclass(frozen=True)
class FrequencyModel:
    """A fitted conditional-frequency model.

    Attributes:
        joint: ``(*keys, target, *inputs, y, n_xy)``.
        input_counts: ``(*keys, target, *inputs, n_x)`` and the most frequent level with its count.
        marginals: ``(*keys, target, y, n_y, k, p)``.
    """

    spec: ModelSpec
    joint: DataFrame
    input_counts: DataFrame
    marginals: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, spec: ModelSpec) -> "FrequencyModel":
        """Fit the model in a single pass over the training data."""
        return cls.from_counts(compute_joint_counts(df, spec), spec)

    @classmethod
    def from_counts(cls, joint: DataFrame, spec: ModelSpec) -> "FrequencyModel":
        """Build a model by deriving the input counts and marginals from joint counts."""
        joint = materialize(joint)
        input_counts = joint.groupBy(*map(quoted, spec.point_columns)).agg(
            F.expr("sum(n_xy) AS n_x"),
            F.expr("min_by(y, struct(-n_xy, y)) AS top_level"),
            F.expr("max(n_xy) AS top_count"),
        )
        level_counts = joint.groupBy(*spec.target_columns, "y").agg(
            F.expr("sum(n_xy) AS n_y")
        )
        totals = level_counts.groupBy(spec.target_columns).agg(
            F.expr("sum(n_y) AS n"), F.expr("count(*) AS k")
        )
        marginals = _join_per_target(level_counts, totals, spec).selectExpr(
            *spec.target_columns, "y", "n_y", "k", f"{spec.smoothed('n_y', 'n')} AS p"
        )
        return cls(spec, joint, input_counts, marginals)

    def merged_with(self, df: DataFrame) -> "FrequencyModel":
        """Return a model updated with new training rows, which are counted in ``joint.n_added``."""
        new_counts = compute_joint_counts(df, self.spec)
        existing_counts = self.joint.select(*map(quoted, new_counts.columns))
        joint = (
            existing_counts.selectExpr("*", "0L AS n_added")
            .union(new_counts.selectExpr("*", "n_xy AS n_added"))
            .groupBy(*map(quoted, self.spec.point_columns), "y")
            .agg(F.expr("sum(n_xy) AS n_xy"), F.expr("sum(n_added) AS n_added"))
        )
        return self.from_counts(joint, self.spec)

    def probabilities(self) -> DataFrame:
        """Return the joint counts with ``n_x``, ``k`` and ``p`` for every pair seen in training."""
        with_totals = self.joint.join(self.input_counts, self.spec.point_columns)
        return _join_per_target(with_totals, self._overall(), self.spec).selectExpr(
            *map(quoted, self.joint.columns),
            "n_x",
            "k",
            f"{self.spec.smoothed('n_xy', 'n_x')} AS p",
        )

    def lookup_table(self) -> DataFrame:
        """Return ``n_x``, ``k``, the most likely level ``pred`` and its ``p`` per seen input."""
        return _join_per_target(
            self.input_counts, self._overall(), self.spec
        ).selectExpr(
            *map(quoted, self.spec.point_columns),
            "n_x",
            "k",
            "top_level AS pred",
            f"{self.spec.smoothed('top_count', 'n_x')} AS p",
        )

    def predict_proba(
        self, df: DataFrame, targets: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per input row, target and level, adding ``target, y, seen, n_xy, p``."""
        spec = self.spec
        with_counts = lookup(
            self._per_target(df, targets), self.input_counts, spec.point_columns
        )
        with_levels = lookup(with_counts, self.marginals, spec.target_columns, "inner")
        joint_counts = self.joint.select(*map(quoted, spec.point_columns), "y", "n_xy")
        return with_levels.join(
            joint_counts, [*spec.point_columns, "y"], "left"
        ).selectExpr(
            *map(quoted, df.columns),
            "target",
            "y",
            "n_x IS NOT NULL AS seen",
            "coalesce(n_xy, 0) AS n_xy",
            f"coalesce({spec.smoothed('coalesce(n_xy, 0)', 'n_x')}, p) AS p",
        )

    def predict_class(
        self, df: DataFrame, targets: Sequence[str] | None = None
    ) -> DataFrame:
        """Predict the most likely level ``pred``, with ``p`` and ``seen``, per row and target.

        Ties are broken by the smallest level. Without training data, ``pred`` and ``p`` are null.
        ``df`` may be a streaming DataFrame.
        """
        spec = self.spec
        with_counts = lookup(
            self._per_target(df, targets), self.input_counts, spec.point_columns
        )
        return _join_per_target(with_counts, self._overall(), spec).selectExpr(
            *map(quoted, df.columns),
            "target",
            "coalesce(top_level, overall_level) AS pred",
            f"coalesce({spec.smoothed('top_count', 'n_x')}, overall_p) AS p",
            "n_x IS NOT NULL AS seen",
        )

    def _overall(self) -> DataFrame:
        return self.marginals.groupBy(self.spec.target_columns).agg(
            F.expr("count(*) AS k"),
            F.expr("min_by(y, struct(-n_y, y)) AS overall_level"),
            F.expr(self.spec.smoothed("max(n_y)", "sum(n_y)", "count(*)")).alias(
                "overall_p"
            ),
        )

    def _per_target(self, df: DataFrame, targets: Sequence[str] | None) -> DataFrame:
        targets = self.spec.targets if targets is None else targets
        unknown = set(targets) - set(self.spec.targets)
        if unknown:
            raise ValueError(f"the model was not fitted for {sorted(unknown)}")
        cleaned = nan_to_null(df, self.spec.inputs)
        return cleaned.withColumn("target", F.explode(array_literal(targets)))


def _join_per_target(
    df: DataFrame, target_stats: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Left-join per-target statistics onto ``df``.

    Without keys the table has one row per target, so it can be broadcast without a size check.
    """
    if spec.keys:
        return lookup(df, target_stats, spec.target_columns)
    return df.join(F.broadcast(target_stats), "target", "left")
