"""Language identification by kernel ridge regression on a string kernel.

Each language has a one-vs-rest regression. The Nyström method restricts them all to a
few hundred landmark passages, so with K the kernel between examples and landmarks and L that among
the landmarks, the coefficients solve (KᵀK + λL) A = KᵀY. Tasks accumulate KᵀK and KᵀY, whose size
does not depend on the data. For scoring, A is multiplied into the landmarks once, which leaves one
matrix product per batch of texts.

Kernel similarity decreases as a text gets longer than the landmark, so long texts are split into
landmark-sized chunks for scoring, without truncation.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.llm.batches import TextFunction, map_texts, text_slices
from taktwerk.llm.columns import text_or_empty
from taktwerk.llm.frames import sample_training_rows, unique_column_name
from taktwerk.llm.string_kernel import MAX_TEXTS, GramMatrix, Landmarks, Spectra
from taktwerk.runtime.scratch import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 17
_SLICE_ROWS = 64
_TRAINING_TASKS = 8
_LANDMARK_CHARS = 1000
_EXCERPT_CHARS = (30, 150)


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters. ``max_examples`` caps the training sample, split evenly by language."""

    max_examples: int = 6000
    n_landmarks: int = 512
    max_gram_length: int = 4
    ridge: float = 0.01

    def __post_init__(self) -> None:
        if not 1 <= self.n_landmarks <= MAX_TEXTS:
            raise ValueError(f"n_landmarks must lie between 1 and {MAX_TEXTS}")


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier with one regression weight per landmark n-gram and language.

    Its size is bounded by the settings and the number of languages, regardless of corpus size.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    max_gram_length: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: KernelSettings = KernelSettings(),
        text_col: str = "text",
        label_col: str = "lang",
    ) -> "LanguageModel":
        """Train on full texts, augmented with excerpts to improve accuracy on short inputs.

        Rows with a null label or no letters are excluded, and duplicate rows count once. If no
        rows remain, the model classifies every text as undetermined.
        """
        labelled = docs.select(
            text_or_empty(text_col).alias("text"),
            F.col(quoted(label_col)).cast("string").alias("lang"),
        ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        sample = sample_training_rows(
            labelled, settings.max_examples, balanced_by="lang"
        )
        sample = materialize(sample.repartition(_TRAINING_TASKS))
        languages = tuple(
            sorted(row.lang for row in sample.select("lang").distinct().collect())
        )
        max_length = settings.max_gram_length
        if not languages:
            return cls(
                (UNDETERMINED,), np.empty(0, np.uint32), np.empty((0, 1)), max_length
            )

        passages = _select_landmark_passages(sample, settings.n_landmarks)
        products = _compute_normal_equations(sample, passages, languages, max_length)
        landmarks = Landmarks(passages, max_length)
        n = len(passages)
        system = products[:, :n] + settings.ridge * landmarks.kernel(passages)
        # Add diagonal jitter, since duplicate landmarks would make the system singular.
        coefficients = np.linalg.solve(system + 1e-8 * np.eye(n), products[:, n:])
        return cls(languages, *landmarks.folded_with(coefficients), max_length)

    def predict(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "language"
    ) -> DataFrame:
        """Add the struct ``output_col`` with each full text's predicted ``lang`` and ``score``.

        The score is that language's regression output, clipped to [0, 1]; ties go to the language
        that sorts first. Long texts are averaged over chunks, so scores are comparable across
        lengths. Chunks are deduplicated and weighted by their distinct n-gram count, so numeric
        tables and repeated words do not dominate the score.

        Null texts and texts without letters get ``und`` and 0. All rows and columns are preserved,
        including duplicate rows; an existing ``output_col`` is replaced.
        """
        result_type = "struct<lang: string, score: double>"
        prediction = map_texts(
            text_or_empty(text_col),
            self._scorer,
            result_type,
            _SLICE_BYTES,
            _SLICE_ROWS,
        )
        return docs.withColumn(output_col, prediction)

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.4,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

        Undetermined texts and texts in unseen scripts are dropped. The default threshold accepts
        a text that mixes two known languages, each of which then scores about 0.5.
        """
        prediction_col = unique_column_name(docs, "language")
        allowed = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        is_accepted = F.col(prediction_col)["lang"].isin(sorted(allowed)) & (
            F.col(prediction_col)["score"] >= min_score
        )
        return (
            self.predict(docs, text_col, prediction_col)
            .filter(is_accepted)
            .drop(prediction_col)
        )

    def _scorer(self) -> TextFunction:
        matrix = GramMatrix(self.grams, self.weights)
        labels = np.array(self.languages, object)

        def score(texts: pa.Array) -> pa.Array:
            weighted_sums = np.zeros((len(texts), len(labels)))
            gram_counts = np.zeros(len(texts))
            for batch in batched(_chunks(texts.to_pylist()), _SLICE_ROWS):
                rows, chunks = map(list, zip(*batch))
                spectra = Spectra.of(chunks, self.max_gram_length)
                np.add.at(
                    weighted_sums,
                    rows,
                    matrix.applied_to(spectra) * spectra.sizes[:, None],
                )
                np.add.at(gram_counts, rows, spectra.sizes)
            scores = weighted_sums / np.maximum(gram_counts, 1)[:, None]
            predictions = np.where(
                gram_counts > 0, labels[scores.argmax(axis=1)], UNDETERMINED
            )
            fields = [
                pa.array(predictions, pa.string()),
                pa.array(scores.max(axis=1).clip(0, 1)),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        return score


def _chunks(texts: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Split texts evenly, up to landmark size, and yield the distinct ``(row, chunk)`` pairs."""
    for row, text in enumerate(texts):
        n_chunks = max(1, -(-len(text) // _LANDMARK_CHARS))
        boundaries = (len(text) * i // n_chunks for i in range(n_chunks + 1))
        for chunk in dict.fromkeys(
            text[start:end] for start, end in pairwise(boundaries)
        ):
            yield row, chunk


def _sample_excerpt(n_chars: int) -> Column:
    """Extract up to ``n_chars`` characters of the text at a deterministic, hash-based offset."""
    n_offsets = F.greatest(F.length("text") - n_chars + 1, F.lit(1))
    start = F.pmod(F.hash("text", F.lit(n_chars)), n_offsets) + 1
    return F.substring(F.col("text"), start, F.lit(n_chars))


def _select_landmark_passages(sample: DataFrame, n_landmarks: int) -> list[str]:
    """Select landmark passages from the sample, round-robin across languages."""
    passages = sample.select("lang", _sample_excerpt(_LANDMARK_CHARS).alias("passage"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"))
    )
    selected = (
        passages.withColumn("turn", rank).orderBy("turn", "lang").limit(n_landmarks)
    )
    return [row.passage for row in selected.collect()]


def _compute_normal_equations(
    sample: DataFrame, passages: list[str], languages: tuple[str, ...], max_length: int
) -> np.ndarray:
    """Compute KᵀK and KᵀY, stacked horizontally, over the sampled texts and their excerpts."""
    shape = (len(passages), len(passages) + len(languages))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(passages, max_length)
        total = np.zeros(shape)
        for batch in batches:
            for rows in text_slices(batch["text"], 4 * _SLICE_BYTES, 4 * _SLICE_ROWS):
                kernel = landmarks.kernel(batch["text"][rows].to_pylist())
                labels = np.array(batch["lang"][rows].to_pylist(), object)
                targets = labels[:, None] == np.array(languages, object)
                total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch([[total.tobytes()]], ["products"])

    texts = F.explode(
        F.array(F.col("text"), *map(_sample_excerpt, _EXCERPT_CHARS))
    ).alias("text")
    partial_sums = (
        sample.select(texts, "lang")
        .mapInArrow(sum_partition, "products binary")
        .collect()
    )
    return sum(np.frombuffer(row.products).reshape(shape) for row in partial_sums)
