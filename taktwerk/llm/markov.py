"""Classify strings as random or ordinary identifiers using two character-level Markov models.

Training and scoring use only built-in Spark functions. A fitted model is a fixed-size lookup table
holding the log-likelihood ratio (random vs. ordinary) of each character transition.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.llm.columns import bind, nested_literal, text_or_empty
from taktwerk.llm.frames import sample_training_rows

_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
ALPHABET = _BASE64 + "_-"

# State 0 represents both the start of a string and any character outside the alphabet.
_N_STATES = len(ALPHABET) + 1

# Alphabets commonly used to encode secret keys.
_KEY_ALPHABETS = (
    _BASE64,
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)

# Common words in source code identifiers, to supplement corpora that contain little code.
_CODE_WORDS = """
abstract access account adapter address application array attribute authentication background batch
buffer builder cache callback channel check child class client column command config connection
container content context controller count create current customer database default delete
dependency description directory display document download element enable engine environment error
event exception execute export factory field file filter find format function get global group
handler header helper http image import index input instance interface item java json key label
layout length library limit list listener load manager maximum message method model module name
network next node number object offset option output package parameter parse path platform process
project property provider proxy query queue read record reference registry remove request resource
response result retry schema search service session set size source state status storage stream
string support system table target template test thread timeout type update url user utils valid
value version view width window with worker wrapper write xml zone
"""
_N_CODE_IDENTIFIERS = 5000


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) of each character given the previous one."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        sample: str = "sample",
        label: str = "is_random",
        smoothing: float = 0.5,
    ) -> "RandomnessModel":
        """Fit the model from per-class transition counts with additive ``smoothing``.

        Rows with a null sample or label are ignored. If either class is missing, every log ratio
        is 0 and the model flags nothing.
        """
        transitions = samples.select(
            F.col(quoted(label)).cast("boolean").alias("is_random"),
            F.explode(
                _encode_transitions(F.nullif(F.col(quoted(sample)), F.lit("")))
            ).alias("step"),
        )
        counts, totals = Counter(), Counter()
        for is_random, transition, n in (
            transitions.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, transition] = n
            totals[is_random, transition // _N_STATES] += n

        def probability(is_random: bool, transition: int) -> float:
            total = totals[is_random, transition // _N_STATES] + smoothing * _N_STATES
            return (counts[is_random, transition] + smoothing) / total

        if len({is_random for is_random, _ in totals}) < 2:
            return cls((0.0,) * _N_STATES**2)
        ratios = (
            probability(True, n) / probability(False, n) for n in range(_N_STATES**2)
        )
        return cls(tuple(round(math.log(ratio), 4) for ratio in ratios))

    def log_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio (random vs. ordinary) of the whole string."""

        def sum_log_ratios(table: Column) -> Column:
            return F.aggregate(
                _encode_transitions(candidate),
                F.lit(0.0),
                lambda acc, i: acc + table[i],
            )

        return bind(
            nested_literal(list(self.log_ratios), "array<double>"), sum_log_ratios
        )


def generate_training_samples(
    docs: DataFrame,
    text: str = "text",
    max_documents: int = 500,
    n_random: int = 20_000,
) -> DataFrame:
    """Generate synthetic ``(sample, is_random)`` training rows for an unlabeled corpus.

    Ordinary identifiers follow common naming conventions. They are built from common programming
    words and from the plain words of up to ``max_documents`` texts, so that the corpus's own
    languages are treated as ordinary. The ``n_random`` random strings are hash digests encoded in
    common key alphabets.
    """
    spark = docs.sparkSession
    texts = sample_training_rows(
        docs.select(text_or_empty(text).alias("text")), max_documents
    )
    word_pattern = r"(?<![A-Za-z0-9])[A-Z]?[a-z]{1,40}(?![A-Za-z0-9])"
    phrase_pattern = f"{word_pattern}(?:[^A-Za-z0-9]{{1,3}}{word_pattern}){{0,2}}"
    phrases = texts.repartition(spark.sparkContext.defaultParallelism).select(
        F.explode(F.regexp_extract_all("text", F.lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )
    words = phrases.select(F.split(F.lower("phrase"), "[^a-z]+").alias("words"))
    identifiers = words.union(_generate_code_phrases(spark)).select(
        _format_identifier(F.col("words")).alias("sample"),
        F.lit(False).alias("is_random"),
    )
    return identifiers.union(
        _generate_random_strings(spark, n_random).withColumn("is_random", F.lit(True))
    )


def _encode_transitions(text: Column) -> Column:
    """Encode each character as the index of its transition from the previous state."""

    def to_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _N_STATES
            + state,
        )

    return bind(
        F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c)),
        to_transitions,
    )


def _choose_by_hash(choices: Column, *seeds: Column) -> Column:
    return F.get(choices, F.pmod(F.hash(*seeds), F.size(choices)))


def _generate_code_phrases(spark: SparkSession) -> DataFrame:
    vocabulary = nested_literal(_CODE_WORDS.split(), "array<string>")
    words = [
        _choose_by_hash(vocabulary, F.col("id"), F.lit(position))
        for position in range(3)
    ]
    return spark.range(_N_CODE_IDENTIFIERS).select(F.array(*words).alias("words"))


def _format_identifier(words: Column) -> Column:
    capitalized = F.transform(words, lambda word: F.initcap(word))
    number = F.pmod(F.xxhash64(words), F.lit(30))
    styles = F.array(
        F.array_join(words, ""),
        F.array_join(words, "_"),
        F.array_join(words, "-"),
        F.array_join(words, "/"),
        F.upper(F.array_join(words, "")),
        F.upper(F.array_join(words, "_")),
        F.array_join(capitalized, ""),
        F.array_join(capitalized, "-"),
        F.array_join(capitalized, "_"),
        F.concat(words[0], F.array_join(F.slice(capitalized, 2, 2), "")),
        F.concat(F.array_join(capitalized, ""), number.cast("string")),
        F.concat_ws("-", words, (2000 + number).cast("string")),
        F.concat_ws("/", (2000 + number).cast("string"), number.cast("string"), words),
        F.concat_ws("_", F.concat(F.lit("v"), number.cast("string")), words),
    )
    return _choose_by_hash(styles, words)


def _generate_random_strings(spark: SparkSession, n_strings: int) -> DataFrame:
    digest = F.left(
        F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit(40)
    )
    encodings = [
        F.translate(digest, _BASE64, (alphabet * 4)[:64]) for alphabet in _KEY_ALPHABETS
    ]
    return spark.range(n_strings).select(
        _choose_by_hash(F.array(*encodings), F.col("id")).alias("sample")
    )
