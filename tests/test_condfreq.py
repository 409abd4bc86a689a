import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from taktwerk.jobs.prediction import load_model, train_model
from taktwerk.operators.condfreq import FrequencyModel, ModelSpec
from taktwerk.operators.lookup import BROADCAST_LIMIT_SETTING
from taktwerk.operators.model_uses import (
    compute_equal_frequency_cuts,
    holdout_predictions,
    impute,
)
from taktwerk.operators.validation import select_features, validate_smoothing
from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from taktwerk.sources.state import StateStore
from tests import brute_force
from tests.compare import assert_same_rows, table_to_rows

SPEC = ModelSpec(["load No.2"], ["dose"])
TRAINING_ROWS = [
    (1, 10),
    (1, 10),
    (1, 20),
    (2, 20),
    (2, 30),
    (None, 10),
    (3, None),
    (math.nan, 30),
]


def create_units_df(spark, rows):
    return create_local_dataframe(spark, rows, "`load No.2` double, dose double")


def create_points_df(spark, *values):
    return create_local_dataframe(
        spark, [(value,) for value in values], "`load No.2` double"
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_predictions_match_hand_computed_probabilities(spark, broadcast_limit):
    marginal_probs = (3 / 8, 3 / 8, 2 / 8)
    expected_probs = {
        1: (3 / 6, 2 / 6, 1 / 6),
        2: (1 / 5, 2 / 5, 2 / 5),
        3: marginal_probs,
        None: marginal_probs,
    }
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        model = FrequencyModel.fit(create_units_df(spark, TRAINING_ROWS), SPEC)
        input_df = create_points_df(spark, *expected_probs)
        assert_same_rows(
            model.predict_proba(input_df).drop("target", "n_xy"),
            [
                (x, y, x in (1, 2), p)
                for x in expected_probs
                for y, p in zip((10, 20, 30), expected_probs[x])
            ],
        )
        assert_same_rows(
            model.predict_class(input_df).drop("target", "seen"),
            [(1, 10, 3 / 6), (2, 20, 2 / 5), (3, 10, 3 / 8), (None, 10, 3 / 8)],
        )


def test_smoothing_assigns_probability_to_all_levels_for_rare_input(spark):
    training_rows = [(0, level) for level in range(70)] + [(1, 33), (1, 41)]
    distribution_df = FrequencyModel.fit(
        create_units_df(spark, training_rows), SPEC
    ).predict_proba(create_points_df(spark, 1))
    expected = [(level, (2 if level in (33, 41) else 1) / 72) for level in range(70)]
    assert_same_rows(distribution_df.select("y", "p"), expected)


def test_mixed_type_targets_share_training_rows(spark):
    rows = [("a", 1, "OK"), ("a", 2, None), ("b", 3, "NG")]
    df = create_local_dataframe(spark, rows, "x string, turns int, verdict string")
    model = FrequencyModel.fit(df, ModelSpec(["x"], ["turns", "verdict"], alpha=0))
    assert_same_rows(
        model.predict_class(df.select("x").distinct()).select("x", "pred", "p"),
        [("a", "1", 1.0), ("a", "OK", 1.0), ("b", "3", 1.0), ("b", "NG", 1.0)],
    )
    with pytest.raises(ValueError, match="not fitted"):
        model.predict_class(df, ["other"])


def test_impute_leaves_nulls_without_training_rows(spark):
    imputed_df = impute(
        create_units_df(spark, [(1, None), (None, 5)]), SPEC.inputs, "dose"
    )
    assert_same_rows(
        imputed_df.select("value", "origin"), [(None, "marginal"), (5, "measured")]
    )


def test_incremental_training_matches_full_fit(spark, tmp_path):
    for load_id, rows in (
        ("old", TRAINING_ROWS[:3]),
        ("new", TRAINING_ROWS[3:]),
        ("new", TRAINING_ROWS[3:]),
    ):
        train_model(
            StateStore(spark, tmp_path), load_id, create_units_df(spark, rows), SPEC
        )
    store = StateStore(spark, tmp_path)
    incremental_model = load_model(store)
    full_model = FrequencyModel.fit(create_units_df(spark, TRAINING_ROWS), SPEC)
    assert_same_rows(
        incremental_model.probabilities().drop("n_added"),
        table_to_rows(full_model.probabilities()),
    )
    assert_same_rows(incremental_model.marginals, table_to_rows(full_model.marginals))
    with pytest.raises(ValueError, match="another model"):
        train_model(
            store,
            "third",
            create_units_df(spark, TRAINING_ROWS),
            replace(SPEC, alpha=2),
        )


def test_holdout_predictions_are_accurate_without_data_leakage(spark):
    rng = random.Random(2)
    loads = [rng.choice([None, *range(10), 100 + n]) for n in range(1001)]
    rows = [(n, x, rng.choice([*[x] * 8, None, -1])) for n, x in enumerate(loads)]
    df = create_local_dataframe(spark, rows, "row_no long, load double, dose double")
    results = holdout_predictions(df, "load", "dose", "row_no", seed=3).collect()

    training_rows = [
        (r.x, r.y) for r in results if not r.held_out and None not in (r.x, r.y)
    ]
    predict = brute_force.fit_predictor(training_rows)
    assert sum(not r.held_out for r in results) == 900
    for row in results:
        assert row.pred == (
            predict(row.x) if row.held_out and row.x is not None else None
        )
    is_correct = [r.pred == r.y for r in results if r.pred is not None]
    assert sum(is_correct) / len(is_correct) > 0.6


def test_cut_points_are_exact_with_heavy_ties(spark):
    values = sorted([0.5] * 60 + [n / 7 for n in range(-20, 23)])
    df = create_local_dataframe(spark, [(value,) for value in values], "v double")
    expected = [values[math.ceil(i * len(values) / 8) - 1] for i in range(1, 8)]
    assert compute_equal_frequency_cuts(df, ["v"], 8) == [expected]


def test_greedy_feature_selection_matches_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for n in range(900):
        a, b, c = (rng.randrange(4) for _ in range(3))
        target = rng.choice([a + b // 2] * 9 + [c])
        rows.append(
            {"n": n, "a": a, "twin": a, "b": b, "c": c, "rare": n % 400, "y": target}
        )
    schema = ", ".join(f"{name} int" for name in rows[0])
    incomplete_rows = [(0, 1, 1, None, 1, 1, 1), (None, 1, 1, 1, 1, 1, None)]
    df = create_local_dataframe(
        spark, [tuple(row.values()) for row in rows] + incomplete_rows, schema
    )

    candidates = ["twin", "rare", "c", "b", "a"]
    expected = brute_force.select_features_greedily(
        rows[:600], rows[600:], candidates, "y"
    )
    assert [step[1] for step in expected] == [None, "a", "b"]
    assert_same_rows(select_features(df, candidates, "y", F.col("n") < 600), expected)


def test_cross_validation_with_single_fold_returns_null_loss(spark):
    df = create_units_df(spark, TRAINING_ROWS).withColumn("line", F.lit(1))
    losses_df = validate_smoothing(df, SPEC.inputs, "dose", "line", [0.1, 1])
    assert_same_rows(losses_df, [(0.1, 0, 5, None, False), (1.0, 0, 5, None, False)])
