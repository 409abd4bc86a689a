"""Evaluation, feature selection and smoothing tuning for the conditional-frequency model.

The input is aggregated into counts once. The models for each day, fold, column pair or candidate
feature are all derived from those counts without rescanning the input.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import quoted
from taktwerk.functions.readings import parse_number
from taktwerk.operators.condfreq import ModelSpec, compute_joint_counts
from taktwerk.operators.lookup import lookup
from taktwerk.operators.transforms import drop_incomplete_rows
from taktwerk.runtime.scratch import materialize
from taktwerk.runtime.session import create_local_dataframe

# Round losses before comparing them to ignore floating-point noise from summation order.
_LOSS_DECIMALS = 12


def run_daily_backtest(df: DataFrame, spec: ModelSpec, time_column: str) -> DataFrame:
    """Evaluate each target on every day after the first, training on all earlier days."""
    dated_rows = df.withColumn("day", F.to_date(quoted(time_column))).filter(
        "day IS NOT NULL"
    )
    counts = materialize(
        compute_joint_counts(dated_rows, replace(spec, keys=(*spec.keys, "day")))
    )
    target_counts = counts.groupBy(*spec.target_columns, "day", "y").agg(
        F.expr("sum(n_xy) AS n_xy")
    )
    mode_by_input = _compute_prior_days_mode(counts, spec.point_columns).drop("n_train")
    fallback = _compute_prior_days_mode(target_counts, spec.target_columns).filter(
        "n_train > 0"
    )
    prediction_sql = "coalesce(leader, overall_leader)"
    return (
        counts.join(mode_by_input, [*spec.point_columns, "day"])
        .join(
            fallback.withColumnRenamed("leader", "overall_leader"),
            [*spec.target_columns, "day"],
        )
        .groupBy(*spec.target_columns, "day", "n_train")
        .agg(
            F.expr("sum(n_xy) AS n_test"),
            F.expr("sum(if(leader IS NULL, n_xy, 0)) AS n_unseen"),
            F.expr(f"sum(if({prediction_sql} = y, n_xy, 0)) AS n_correct"),
            F.expr(
                f"sum(n_xy * abs({prediction_sql} - y)) / sum(n_xy) AS mean_abs_error"
            ),
        )
    )


def _compute_prior_days_mode(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the most frequent level and the row count over all earlier days, per group and day.

    Running counts never decrease, so the mode is the level with the highest one on any earlier day.
    """
    group_cols = [quoted(name) for name in group_cols]
    prior_days = (
        Window.partitionBy(*group_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_count = F.sum("n_xy").over(
        Window.partitionBy(*group_cols, "y").orderBy("day")
    )
    return (
        counts.withColumn("running", running_count)
        .groupBy(*group_cols, "day")
        .agg(F.expr("min(struct(-running, y)) AS best"), F.expr("sum(n_xy) AS n"))
        .select(
            *group_cols,
            "day",
            F.min("best").over(prior_days).getField("y").alias("leader"),
            F.sum("n").over(prior_days).alias("n_train"),
        )
    )


def validate_smoothing(
    df: DataFrame,
    input_cols: Sequence[str],
    target: str,
    fold_col: str,
    alphas: Sequence[float],
) -> DataFrame:
    """Compute the cross-validated log loss of each smoothing parameter in ``alphas``.

    Training counts are the totals minus the held-out fold's counts. Rows whose target level occurs
    in no other fold are skipped. ``best`` marks the lowest loss; ties go to the smallest alpha.
    """
    counts = materialize(
        compute_joint_counts(df, ModelSpec(input_cols, [target], keys=[fold_col]))
    )

    def count_out_of_fold(columns: Sequence[str], output_col: str) -> DataFrame:
        group_cols = ["target", *map(quoted, columns)]
        fold_counts = counts.groupBy(fold_col, *group_cols).agg(
            F.expr("sum(n_xy) AS own")
        )
        return fold_counts.withColumn(
            output_col,
            F.sum("own").over(Window.partitionBy(*group_cols)) - F.col("own"),
        )

    level_counts = count_out_of_fold(["y"], "n_y")
    is_first_fold = (
        F.row_number().over(Window.partitionBy("target", "y").orderBy(fold_col)) == 1
    )
    all_folds = Window.partitionBy("target")
    fold_stats = (
        level_counts.withColumn("is_first", is_first_fold)
        .groupBy(fold_col, "target")
        .agg(
            F.expr("sum(own) AS own"),
            F.expr("count_if(is_first) AS first_levels"),
            F.expr("count_if(n_y = 0) AS own_levels"),
        )
        .select(
            fold_col,
            (F.sum("own").over(all_folds) - F.col("own")).alias("n"),
            (F.sum("first_levels").over(all_folds) - F.col("own_levels")).alias("k"),
        )
    )
    cv_counts = (
        count_out_of_fold([*input_cols, "y"], "n_xy")
        .join(
            count_out_of_fold(input_cols, "n_x").drop("target", "own"),
            [fold_col, *input_cols],
        )
        .join(level_counts.drop("target", "own"), [fold_col, "y"])
        .join(fold_stats, fold_col)
    )

    def build_loss_sql(alpha: float) -> str:
        spec = ModelSpec(input_cols, [target], alpha)
        probability_sql = spec.smoothed("if(n_x > 0, n_xy, n_y)", "if(n_x > 0, n_x, n)")
        return f"sum(if(n_y > 0, own * coalesce(-ln({probability_sql}), double('inf')), NULL))"

    n_scored, n_skipped, *loss_sums = cv_counts.selectExpr(
        "coalesce(sum(if(n_y > 0, own, 0)), 0)",
        "coalesce(sum(if(n_y > 0, 0, own)), 0)",
        *map(build_loss_sql, alphas),
    ).first()
    losses = {
        alpha: total / n_scored for alpha, total in zip(alphas, loss_sums) if n_scored
    }
    best_alpha = min(
        losses, key=lambda a: (round(losses[a], _LOSS_DECIMALS), a), default=None
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (float(a), n_scored, n_skipped, losses.get(a), a == best_alpha)
            for a in alphas
        ],
        "alpha double, n_scored bigint, n_skipped bigint, log_loss double, best boolean",
    )


def screen_pairs(
    df: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Score each ordered pair of low-cardinality columns by how well the first predicts the second.

    ``n_correct`` counts the test rows that the model predicts correctly, and ``n_baseline`` those
    that a majority-class baseline does. Each row is counted map-side once per unordered column
    pair, so the shuffle size is bounded by the number of columns and their cardinalities.
    """
    dtypes = dict(df.dtypes)
    values_sql = ", ".join(parse_number(name, dtypes[name]) for name in columns)
    numeric_values = F.expr(f"cast(array({values_sql}) AS array<double>) AS numbers")
    remaining_sql = "slice(numbers, x_no + 2, size(numbers))"
    unordered_counts = (
        df.select(numeric_values, _training_flag(is_training))
        .selectExpr("*", "posexplode_outer(numbers) AS (x_no, x)")
        .filter("x IS NOT NULL")
        .selectExpr(
            "is_training", "x_no", "x", f"posexplode_outer({remaining_sql}) AS (gap, y)"
        )
        .filter("y IS NOT NULL")
        .groupBy("x_no", F.expr("x_no + 1 + gap AS y_no"), "x", "y")
        .agg(*_train_test_count_exprs())
    )
    ordered_pairs_sql = (
        "stack(2, x_no, y_no, x, y, y_no, x_no, y, x) AS (x_no, y_no, x, y)"
    )
    counts = materialize(
        unordered_counts.selectExpr(ordered_pairs_sql, "n_train", "n_test")
    )

    pair_keys = ["x_no", "y_no"]
    baselines = _compute_baselines(counts, pair_keys).filter(
        "total_train > 0 AND total_test > 0"
    )
    group_cols = [*pair_keys, "total_train", "total_test", "n_baseline"]
    scores = _count_correct(
        lookup(counts, baselines, pair_keys, "inner"), group_cols, ["x"]
    )
    column_names = array_literal(columns)
    return scores.select(
        F.get(column_names, F.col("x_no")).alias("x_column"),
        F.get(column_names, F.col("y_no")).alias("y_column"),
        F.col("total_train").alias("n_train"),
        F.col("total_test").alias("n_test"),
        "n_correct",
        "n_baseline",
    )


def select_features(
    df: DataFrame, candidates: Sequence[str], target: str, is_training: Column
) -> DataFrame:
    """Run greedy forward selection on numeric features until test accuracy stops improving.

    Returns ``(round_no, added_column, n_correct, n_test)``, where round 0 uses no features. Each
    round scores all remaining candidates in one job; ties go to the name that sorts first.
    """
    remaining = {name: f"x_{i}" for i, name in enumerate(sorted(candidates))}
    counts = materialize(
        drop_incomplete_rows(df, [*candidates, target])
        .select(
            *[F.col(quoted(name)).alias(alias) for name, alias in remaining.items()],
            F.col(quoted(target)).alias("y"),
            _training_flag(is_training),
        )
        .groupBy(*remaining.values(), "y")
        .agg(*_train_test_count_exprs())
    )
    baseline_stats = _compute_baselines(counts, []).first()

    rounds = [(None, baseline_stats.n_baseline or 0)]
    selected: list[str] = []
    while remaining:
        trial_sql = (
            f"posexplode(array({', '.join(remaining.values())})) AS (trial_no, x)"
        )
        trials = _sum_counts_by_level(
            counts.selectExpr("*", trial_sql), ["trial_no", *selected, "x"]
        )
        trials = trials.withColumn("baseline", F.lit(baseline_stats.baseline))
        scores = _count_correct(trials, ["trial_no"], [*selected, "x"])
        best = scores.orderBy(F.desc("n_correct"), "trial_no").first()
        if best is None or best.n_correct <= rounds[-1][1]:
            break
        name = list(remaining)[best.trial_no]
        selected.append(remaining.pop(name))
        rounds.append((name, best.n_correct))
    return create_local_dataframe(
        df.sparkSession,
        [
            (i, name, n_correct, baseline_stats.total_test or 0)
            for i, (name, n_correct) in enumerate(rounds)
        ],
        "round_no int, added_column string, n_correct bigint, n_test bigint",
    )


def _training_flag(is_training: Column) -> Column:
    """Build the ``is_training`` column, assigning rows with a null condition to the test set."""
    return F.coalesce(is_training, F.lit(False)).alias("is_training")


def _train_test_count_exprs() -> list[Column]:
    return [
        F.expr("count_if(is_training) AS n_train"),
        F.expr("count_if(NOT is_training) AS n_test"),
    ]


def _value_at_mode_sql(column: str) -> str:
    """Build SQL for ``column`` at the most frequent training level; ties go to the lowest level."""
    return f"min_by({column}, struct(-n_train, y)) FILTER (WHERE n_train > 0)"


def _sum_counts_by_level(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    return counts.groupBy(*group_cols, "y").agg(
        F.expr("sum(n_train) AS n_train"), F.expr("sum(n_test) AS n_test")
    )


def _compute_baselines(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's most frequent training level and the number of test rows matching it."""
    return (
        _sum_counts_by_level(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n_train) AS total_train"),
            F.expr("sum(n_test) AS total_test"),
            F.expr(f"{_value_at_mode_sql('y')} AS baseline"),
            F.expr(f"{_value_at_mode_sql('n_test')} AS n_baseline"),
        )
    )


def _count_correct(
    counts: DataFrame, group_cols: list[str], input_cols: list[str]
) -> DataFrame:
    """Count correct test predictions per group, using each input's mode or ``baseline`` if unseen."""
    hits_sql = f"coalesce({_value_at_mode_sql('n_test')}, sum(if(y = baseline, n_test, 0))) AS hits"
    hits_by_input = counts.groupBy(*group_cols, *input_cols).agg(F.expr(hits_sql))
    return hits_by_input.groupBy(*group_cols).agg(F.expr("sum(hits) AS n_correct"))
