"""Applications of the conditional-frequency model: imputation, anomaly detection and binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.operators.condfreq import FrequencyModel, ModelSpec
from taktwerk.operators.lookup import lookup
from taktwerk.operators.quantiles import value_counts
from taktwerk.operators.ranking import range_partition_and_sort, with_running_total
from taktwerk.operators.sampling import TEST, train_test_split
from taktwerk.operators.transforms import drop_incomplete_rows, nan_to_null, project

_X_TO_Y = ModelSpec(inputs=["x"], targets=["y"])


def holdout_predictions(
    df: DataFrame,
    x: str,
    y: str,
    id_col: str,
    train_fraction: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Fit on a random training split and predict the holdout: ``(id, x, y, held_out, pred)``.

    ``pred`` is null unless the row is held out and has a non-null x.
    """
    pairs = nan_to_null(project(df, {id_col: id_col, "x": x, "y": y}), ["x", "y"])
    split = train_test_split(pairs, [id_col], train_fraction, seed)
    flagged = split.selectExpr(
        quoted(id_col), "x", "y", f"split = '{TEST}' AS held_out"
    )
    model = FrequencyModel.fit(flagged.filter("NOT held_out"), _X_TO_Y)
    return model.predict_class(flagged).selectExpr(
        *map(quoted, flagged.columns),
        "if(held_out AND x IS NOT NULL, pred, NULL) AS pred",
    )


def impute(df: DataFrame, inputs: Sequence[str], target: str) -> DataFrame:
    """Add ``value``, the target imputed with its most likely class where missing, and ``origin``.

    The origin is ``measured``, ``conditional`` on the inputs, or ``marginal`` for unseen inputs.
    """
    model = FrequencyModel.fit(df, ModelSpec(inputs, [target]))
    origin = f"""
        CASE WHEN {quoted(target)} IS NOT NULL THEN 'measured'
             WHEN seen THEN 'conditional'
             ELSE 'marginal' END AS origin"""
    return model.predict_class(nan_to_null(df, [target])).selectExpr(
        *map(quoted, df.columns), f"coalesce({quoted(target)}, pred) AS value", origin
    )


def find_least_likely_rows(
    df: DataFrame, x: str, y: str, group_col: str, id_col: str, n: int
) -> DataFrame:
    """Return the ``n`` rows per group with the lowest P(y | x), using a single global model."""
    projected = project(df, {group_col: group_col, id_col: id_col, "x": x, "y": y})
    complete = drop_incomplete_rows(projected, ["x", "y"])
    probabilities = (
        FrequencyModel.fit(complete, _X_TO_Y).probabilities().select("x", "y", "p")
    )
    # Spark applies the rank limit before the shuffle, so large groups are not shuffled in full.
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy("p", id_col))
    ranked = lookup(complete, probabilities, ["x", "y"], "inner").withColumn(
        "rank", rank
    )
    return ranked.filter(f"rank <= {n}").select(
        group_col, "rank", id_col, "x", "y", "p"
    )


def compute_equal_frequency_cuts(
    df: DataFrame, columns: Sequence[str], bins: int
) -> list[list[float]]:
    """Compute each column's exact cut points: its sorted values at the ranks ceil(i * n / bins)."""
    casts_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    values = df.selectExpr(f"posexplode(array({casts_sql})) AS (column_no, value)")
    counts = range_partition_and_sort(
        value_counts(values, ["column_no"]), ["column_no", "value"]
    )
    cut_exprs = [
        f"min(if(so_far * {bins} >= total * {i}, value, NULL))" for i in range(1, bins)
    ]
    cuts_by_column = dict(
        with_running_total(
            counts, ["column_no"], F.col("_range"), ["value"], weight="n"
        )
        .groupBy("column_no")
        .agg(F.expr(f"array({', '.join(cut_exprs)})"))
        .collect()
    )
    return [cuts_by_column.get(column_no, []) for column_no in range(len(columns))]


def fit_binned_distribution(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Fit the model to two continuous columns using equal-frequency binning.

    A value's bin is the number of cut points below it, so equal values share a bin. The result
    has one row ``(x_bin, y_bin, x_max, y_max, n_xy, p)`` per pair of non-empty x and y bins.
    """
    complete = drop_incomplete_rows(
        project(df, {"x_value": x, "y_value": y}), ["x_value", "y_value"]
    )
    x_cuts, y_cuts = compute_equal_frequency_cuts(complete, complete.columns, bins)
    joint_counts = complete.groupBy(
        _bin_index("x_value", x_cuts).alias("x"),
        _bin_index("y_value", y_cuts).alias("y"),
    ).agg(
        F.expr("'y' AS target"),
        F.expr("count(*) AS n_xy"),
        F.expr("max(x_value) AS x_max"),
        F.expr("max(y_value) AS y_max"),
    )
    model = FrequencyModel.from_counts(joint_counts, _X_TO_Y)
    x_bins = model.joint.groupBy("x").agg(F.expr("max(x_max) AS x_max"))
    y_bins = model.joint.groupBy("y").agg(F.expr("max(y_max) AS y_max"))
    return (
        model.predict_proba(x_bins)
        .join(y_bins, "y")
        .selectExpr("x AS x_bin", "y AS y_bin", "x_max", "y_max", "n_xy", "p")
    )


def _bin_index(col_name: str, cuts: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(["0", *(f"int({col_name} > double('{cut!r}'))" for cut in cuts)])
    )
