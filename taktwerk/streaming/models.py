"""Training and scoring the conditional-frequency model on a stream of measurements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taktwerk.functions.names import quoted
from taktwerk.jobs.prediction import add_training_rows
from taktwerk.operators.condfreq import FrequencyModel, ModelSpec
from taktwerk.sources.state import StateStore, Update
from taktwerk.streaming.batches import start_append_stream, start_update_stream


def stream_training(
    df: DataFrame, spec: ModelSpec, store: StateStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally train the stored model on each batch. It can be loaded at any time."""

    def apply_batch(batch: DataFrame, update: Update) -> None:
        add_training_rows(store, update, batch, spec)

    return start_update_stream(
        df.select(*map(quoted, spec.columns)), store, apply_batch, interval
    )


def stream_scoring(
    df: DataFrame,
    model: FrequencyModel,
    id_columns: Sequence[str],
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each row and append ``(*id_columns, target, pred, p, seen)`` to a Parquet table."""
    predictions = model.predict_class(df).select(
        *id_columns, "target", "pred", "p", "seen"
    )
    return start_append_stream(predictions, output_dir, checkpoint_dir, interval)
