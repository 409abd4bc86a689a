"""Queries that fit and apply the conditional-frequency model to ``measurements``.

Some queries train on *old* units and score *new* ones. Old units were measured before
``NEW_UNITS_START_DATE``. All others, including those with a null timestamp, are new.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.times import plant_time_literal
from taktwerk.jobs.prediction import load_model, train_model, write_split
from taktwerk.operators.catalog import (
    LOW_CARDINALITY,
    classify_columns,
    collect_column_names,
)
from taktwerk.operators.condfreq import FrequencyModel, ModelSpec
from taktwerk.operators.model_uses import (
    fit_binned_distribution,
    impute,
    find_least_likely_rows,
)
from taktwerk.operators.transforms import nan_to_null
from taktwerk.operators.validation import (
    run_daily_backtest,
    screen_pairs,
    select_features,
    validate_smoothing,
)
from taktwerk.runtime.scratch import new_scratch_path, save_table
from taktwerk.sources.state import StateStore
from taktwerk.sources.tables import read_table

BATH_TEMPERATURE = "m03"
PRESS_LOAD = "m05"
PRESS_DEPTH = "m06"
PEAK_FORCE = "m08"
COIL_TURNS = "m09"
RESIN_DOSE = "m13"
OVEN_TEMPERATURE = "m16"
LEAK_RATE = "m25"
HUMIDITY = "m30"

NEW_UNITS_START_DATE = "2025-03-22"

LOAD_TO_DOSE = ModelSpec([PRESS_LOAD], [RESIN_DOSE])
PRESS_TO_DOSE = ModelSpec([PRESS_LOAD, PRESS_DEPTH], [RESIN_DOSE])
PRESS_TO_DOSE_AND_OVEN = ModelSpec(
    [PRESS_LOAD, PRESS_DEPTH], [RESIN_DOSE, OVEN_TEMPERATURE]
)

DOSE_CANDIDATES = (
    BATH_TEMPERATURE,
    PRESS_LOAD,
    PRESS_DEPTH,
    COIL_TURNS,
    OVEN_TEMPERATURE,
    HUMIDITY,
)

_PRESS_INPUT_ALIASES = {PRESS_LOAD: "x1", PRESS_DEPTH: "x2"}


def read_old_and_new_units(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the measurements into those before ``NEW_UNITS_START_DATE`` and all others."""
    df = _read_measurements(spark, data_dir)
    return df.filter(_is_old()), df.filter(~_is_old() | F.col("measured_at").isNull())


def condfreq_fit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of resin dose and oven temperature given press load and depth.

    Return the model's conditional probability table.
    """
    store = StateStore(spark, model_dir or new_scratch_path(spark, "model"))
    train_model(
        store, "all units", _read_measurements(spark, data_dir), PRESS_TO_DOSE_AND_OVEN
    )
    return load_model(store).probabilities().withColumnsRenamed(_PRESS_INPUT_ALIASES)


def condfreq_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's smoothed marginal distribution, the fallback for unseen inputs."""
    return FrequencyModel.fit(
        _read_measurements(spark, data_dir), PRESS_TO_DOSE_AND_OVEN
    ).marginals


def condfreq_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both targets' full distributions for each distinct input among the new units."""
    old_df, new_df = read_old_and_new_units(spark, data_dir)
    input_cols = PRESS_TO_DOSE_AND_OVEN.inputs
    inputs_df = nan_to_null(new_df.select(*input_cols), input_cols).distinct()
    distributions_df = FrequencyModel.fit(old_df, PRESS_TO_DOSE_AND_OVEN).predict_proba(
        inputs_df
    )
    return distributions_df.drop("n_xy").withColumnsRenamed(_PRESS_INPUT_ALIASES)


def condfreq_class_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each new unit's most likely resin dose with a saved model trained on old units."""
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    old_df, new_df = read_old_and_new_units(spark, data_dir)
    store = StateStore(spark, posixpath.join(output_dir, "model"))
    train_model(store, "old units", old_df, PRESS_TO_DOSE)
    predictions_df = (
        load_model(store).predict_class(new_df).select("row_no", "pred", "p", "seen")
    )
    return save_table(predictions_df, posixpath.join(output_dir, "predictions"))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = 0.9,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Create a reproducible random split of exact size and write both sets with all columns."""
    output_dir = output_dir or new_scratch_path(spark, "split")
    split_df = write_split(
        _read_measurements(spark, data_dir),
        ["row_no"],
        output_dir,
        train_fraction,
        seed,
    )
    return split_df.select("row_no", "line_id", "split")


def condfreq_model_merge(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Save a model of the old units, then merge in the new units without rereading the old."""
    store = StateStore(spark, model_dir or new_scratch_path(spark, "model"))
    old_df, new_df = read_old_and_new_units(spark, data_dir)
    train_model(store, "old units", old_df, LOAD_TO_DOSE)
    train_model(store, "new units", new_df, LOAD_TO_DOSE)
    return (
        load_model(store)
        .probabilities()
        .drop("target")
        .withColumnRenamed(PRESS_LOAD, "x")
    )


def condfreq_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of the most likely resin dose per production line and press load."""
    spec = ModelSpec([PRESS_LOAD], [RESIN_DOSE], keys=["line_id"])
    lookup_df = FrequencyModel.fit(
        _read_measurements(spark, data_dir), spec
    ).lookup_table()
    return lookup_df.drop("target").withColumnRenamed(PRESS_LOAD, "x")


def impute_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's resin dose, imputing missing readings with the most likely value."""
    imputed_df = impute(
        _read_measurements(spark, data_dir), PRESS_TO_DOSE.inputs, RESIN_DOSE
    )
    return imputed_df.select("row_no", "value", "origin")


def unlikely_readings(
    spark: SparkSession, data_dir: str, per_line: int = 20
) -> DataFrame:
    """Return the units on each line whose resin dose is least likely given their press load."""
    df = _read_measurements(spark, data_dir)
    return find_least_likely_rows(
        df, PRESS_LOAD, RESIN_DOSE, "line_id", "row_no", per_line
    )


def condfreq_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each day's resin dose predictions as if the model were refitted nightly."""
    return run_daily_backtest(
        _read_measurements(spark, data_dir), LOAD_TO_DOSE, "measured_at"
    ).drop("target")


def condfreq_alpha_validation(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = (0.01, 0.1, 1, 10)
) -> DataFrame:
    """Find the best smoothing alpha by cross-validation, holding out one line at a time."""
    return validate_smoothing(
        _read_measurements(spark, data_dir), [PRESS_LOAD], RESIN_DOSE, "line_id", alphas
    )


def feature_pair_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate low-cardinality feature-target pairs, training on old units and testing on new."""
    df = _read_measurements(spark, data_dir)
    headers_df = read_table(spark, data_dir, "measurement_headers")
    types_df = classify_columns(df, headers_df, order_by=None)
    supported_cols = collect_column_names(
        types_df.filter(F.col("type") == LOW_CARDINALITY)
    )
    return screen_pairs(df, supported_cols, _is_old())


def greedy_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward feature selection for resin dose until the score on new units stops improving."""
    return select_features(
        _read_measurements(spark, data_dir), DOSE_CANDIDATES, RESIN_DOSE, _is_old()
    )


def continuous_feature_prediction(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Fit the distribution of leak rate given peak force, using equal-frequency bins for both."""
    return fit_binned_distribution(
        _read_measurements(spark, data_dir), PEAK_FORCE, LEAK_RATE, bins
    )


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def _is_old() -> Column:
    return F.col("measured_at") < plant_time_literal(NEW_UNITS_START_DATE)
