"""Conditional-frequency model jobs: prediction, holdout, persistence and incremental training."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from taktwerk.operators.catalog import classify_column_pairs
from taktwerk.operators.condfreq import FrequencyModel, ModelSpec
from taktwerk.operators.model_uses import holdout_predictions
from taktwerk.operators.sampling import train_test_split
from taktwerk.runtime.scratch import materialize, save_table
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import write_csv
from taktwerk.sources.measurement_csv import ROW_NUMBER, MeasurementExport
from taktwerk.sources.state import StateStore, Update

_MODEL_TABLES = ("joint", "input_counts", "marginals")


class UnsupportedPairError(ValueError):
    """Raised when the model does not support a pair of column types."""


def predict_feature(
    export: MeasurementExport,
    catalog_df: DataFrame,
    x_header: str,
    y_header: str,
    x_values: Sequence[float],
    alpha: float = 1.0,
) -> DataFrame:
    """Return the distribution ``(x, y, seen, p)`` of one measurement given values of another.

    Raises ``UnsupportedPairError`` unless the catalog lists both as ``low_cardinality``.
    """
    spark = export.rows.sparkSession
    pair_df = create_local_dataframe(
        spark, [(x_header, y_header)], "x_column string, y_column string"
    )
    column_types_df = catalog_df.selectExpr("fullname AS column_name", "number", "type")
    classification = (
        classify_column_pairs(column_types_df, pair_df).orderBy("supported").first()
    )
    if not classification.supported:
        raise UnsupportedPairError(
            f"there is no model for the types {classification.type_pair}"
        )

    train_df = export.numbers(x=x_header, y=y_header)
    model = FrequencyModel.fit(train_df, ModelSpec(["x"], ["y"], alpha))
    input_df = create_local_dataframe(
        spark, [(float(x),) for x in dict.fromkeys(x_values)], "x double"
    )
    return model.predict_proba(input_df).select("x", "y", "seen", "p")


def predict_holdout(
    export: MeasurementExport,
    x_header: str,
    y_header: str,
    output_dir: str,
    seed: int,
    train_fraction: float = 0.9,
) -> DataFrame:
    """Fit on a random split of an export and overwrite a CSV with ``x, pred`` for the holdout set.

    Returns every row of the export as ``(row_no, x, y, held_out, pred)``.
    """
    df = materialize(export.numbers(x=x_header, y=y_header))
    predictions_df = holdout_predictions(df, "x", "y", ROW_NUMBER, train_fraction, seed)
    write_csv(
        predictions_df.filter("held_out AND x IS NOT NULL").select("x", "pred"),
        output_dir,
    )
    return predictions_df


def write_split(
    df: DataFrame,
    id_columns: Sequence[str],
    output_dir: str,
    train_fraction: float,
    seed: int,
) -> DataFrame:
    """Overwrite ``output_dir`` with partitions ``split=train`` and ``split=test``; return both."""
    split_df = train_test_split(df, id_columns, train_fraction, seed)
    return save_table(split_df, output_dir, partition_by=["split"])


def load_model(store: StateStore) -> FrequencyModel:
    """Load the most recently saved model from the store."""
    if "model" not in store.notes:
        raise FileNotFoundError(f"no model is saved in {store.root}")
    return FrequencyModel(
        ModelSpec(**store.notes["model"]), *map(store.read, _MODEL_TABLES)
    )


def add_training_rows(
    store: StateStore, update: Update, train_df: DataFrame, spec: ModelSpec
) -> None:
    """Merge ``train_df`` into the saved model, or fit one if missing, and stage it in ``update``."""
    if "model" in store.notes:
        saved_model = load_model(store)
        if saved_model.spec != spec:
            raise ValueError(f"{store.root} holds another model: {saved_model.spec}")
        model = saved_model.merged_with(train_df)
    else:
        model = FrequencyModel.fit(train_df, spec)
    for name in _MODEL_TABLES:
        update.replace(name, getattr(model, name))
    update.note(model=asdict(spec))


def train_model(
    store: StateStore, load_id: str, train_df: DataFrame, spec: ModelSpec
) -> None:
    """Train the model incrementally and save it, without rereading rows from earlier loads.

    Repeating a load ID is a no-op.
    """
    if store.has_load(load_id):
        return
    update = store.begin()
    add_training_rows(store, update, train_df, spec)
    update.commit(load_id)
