"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate example: all preceding turns are the context, and only that
reply contributes to the loss. Conversations are split into parts of consecutive turns, so no row
or task has to hold a very long conversation in full. A typical conversation has a single part.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from taktwerk.llm.columns import prefix_scan, text_or_empty
from taktwerk.operators.lookup import LookupTable
from taktwerk.operators.ranking import with_row_number

_LAST_STRETCH = 2**63 - 1
_BATCH_ROWS = 1000
_SUMMARY_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` special tokens are escaped by
    inserting a backslash after their first character. Strings that already look escaped get an
    extra backslash, so escaping is always reversible. All other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    target_role: str = "assistant"

    def __post_init__(self) -> None:
        tokens = self._controls
        suffixes = {token[n:] for token in tokens for n in range(1, len(token))}
        if (
            any(len(token) < 2 or "\\" in token for token in tokens)
            or any(first in second for first, second in permutations(tokens, 2))
            or any(token.startswith(suffix) for token in tokens for suffix in suffixes)
        ):
            raise ValueError(
                "control strings need two characters, no backslash and no overlap"
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, self._any_control(r"{first}(?=\\*+{rest})"), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, self._any_control(r"\\(?<={first}\\)(?=\\*+{rest})"), ""
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(body: Column) -> Column:
            role, text = (
                F.substring_index(body, self.text_start, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pattern = f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        return F.transform(
            F.regexp_extract_all(formatted_text, F.lit(pattern), 1), parse_turn
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _any_control(self, pattern: str) -> str:
        suffixes_by_first_char: dict[str, list[str]] = {}
        for token in self._controls:
            suffixes_by_first_char.setdefault(re.escape(token[0]), []).append(
                re.escape(token[1:])
            )
        return "|".join(
            pattern.format(first=first, rest=f"(?:{'|'.join(suffixes)})")
            for first, suffixes in suffixes_by_first_char.items()
        )


def expand_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = 64,
) -> DataFrame:
    """Expand rows of ``conv_id, turn, role, text`` into one training example per reply.

    The output columns are ``conv_id``; ``example`` (zero-based) and ``n_examples``; ``part``
    (zero-based) and the conversation's ``n_parts``; ``text``; and ``loss_start`` and ``loss_end``,
    the reply's code point offsets in that text (end exclusive). An example is the concatenation of
    its parts, and only the last part has a loss span. Turns after the last reply have no training
    target and are dropped, unless ``keep_unanswered`` is set, which adds an extra example
    containing the whole conversation and no loss span.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    are dropped. Other columns are ignored.
    """
    rows = _assign_blocks(turns_df, turns_per_part)
    blocks_df = _format_blocks(rows, template).join(
        _compute_block_positions(rows, template, keep_unanswered).hint("merge"),
        ["conv_id", "block"],
    )
    # A block is the last part of the examples for its own replies, and context for all later ones.
    example_index = F.explode(F.sequence("replies_before", F.col("n_examples") - 1))
    reply_span = F.get(
        "replies", (F.col("example") - F.col("replies_before")).cast("int")
    )
    truncated_text = F.left("transcript", reply_span["end"] + len(template.turn_end))
    return (
        blocks_df.where(F.col("replies_before") < F.col("n_examples"))
        .withColumn("example", example_index)
        .select(
            "conv_id",
            "example",
            "n_examples",
            "part",
            "n_parts",
            F.coalesce(truncated_text, "transcript").alias("text"),
            reply_span["start"].alias("loss_start"),
            reply_span["end"].alias("loss_end"),
        )
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse complete examples and return one row of counts and digests per conversation.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) describe the
    last example. ``loss_chars`` and ``loss_sha256`` describe the unescaped text of all loss spans,
    in order. ``formatted_chars`` is the total length of all ``n_examples`` examples. Hashing is
    sequential, so a digest's input (one part per reply, plus the parts of the last example) is
    streamed through a single task in small batches. All other parts only contribute to the totals,
    so their text is not shuffled.
    """
    is_last_example = F.col("example") == F.col("n_examples") - 1
    turns = F.transform(
        template.parse(F.col("text")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    totals_df = examples_df.groupBy("conv_id").agg(
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count_if(F.col("part") == 0).alias("n_examples"),
    )
    parsed_df = examples_df.where(
        is_last_example | F.col("loss_start").isNotNull()
    ).select(
        "conv_id",
        "example",
        "n_examples",
        "part",
        "n_parts",
        F.when(is_last_example, turns).alias("turns"),
        template.unescape(loss_text).alias("loss"),
        F.lit(None).cast(f"struct<{_SUMMARY_FIELDS}>").alias("summary"),
    )
    preaggregated_df = _map_rows(
        parsed_df, _preaggregate_complete_conversations
    ).repartition("conv_id")
    sorted_df = preaggregated_df.sortWithinPartitions("conv_id", "example", "part")
    digests_df = _map_rows(sorted_df, _summarize_conversations).select(
        "conv_id", "summary.*"
    )
    return digests_df.join(totals_df.hint("merge"), "conv_id")


def _assign_blocks(turns_df: DataFrame, size: int) -> DataFrame:
    """Pack each turn into struct ``t`` and assign it a size-bounded ``block``, in turn order.

    A block is a range of turn numbers. Blocks skewed by duplicate or null turn numbers are split
    further, using a distributed sort of only their rows.
    """
    bucket = F.coalesce(F.floor(F.col("turn") / size), F.lit(_LAST_STRETCH)).alias(
        "stretch"
    )
    turn = F.struct(
        "turn", *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )
    rows = turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id", bucket, turn.alias("t")
    )
    key_columns = ["conv_id", "stretch"]
    skewed_keys = LookupTable(
        rows.groupBy(key_columns).count().where(F.col("count") > 2 * size), key_columns
    )
    if skewed_keys.rows.count():
        joined_df = skewed_keys.join_to(rows)
        numbered_df = with_row_number(
            joined_df.where("count IS NOT NULL"), [*key_columns, "t"]
        )
        rows = (
            joined_df.where("count IS NULL")
            .withColumn("row_no", F.lit(0))
            .unionByName(numbered_df)
        )
    else:
        rows = rows.withColumn("row_no", F.lit(0))
    return rows.selectExpr(
        "conv_id", f"struct(stretch, row_no div {size} AS share) AS block", "t"
    )


def _format_blocks(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build each block's ``transcript`` and compute the spans of its ``replies``."""

    def format_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        return F.struct(
            F.concat(
                F.lit(template.turn_start), role, F.lit(template.text_start)
            ).alias("head"),
            F.concat(template.escape(turn["text"]), F.lit(template.turn_end)).alias(
                "body"
            ),
            (turn["role"] == template.target_role).alias("is_reply"),
        )

    def get_reply_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["body"])
        end = end - len(template.turn_end)
        return F.when(
            turn["is_reply"], F.struct(start.alias("start"), end.alias("end"))
        )

    sorted_turns = F.transform(F.sort_array(F.collect_list("t")), format_turn)
    turn_texts = F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"]))
    end_offsets = prefix_scan(F.transform(turn_texts, lambda turn: F.length(turn)))
    return (
        rows.repartition("conv_id", "block")
        .groupBy("conv_id", "block")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            "block",
            F.array_join(turn_texts, "").alias("transcript"),
            F.array_compact(F.zip_with("turns", end_offsets, get_reply_span)).alias(
                "replies"
            ),
        )
    )


def _compute_block_positions(
    rows: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Compute each block's ``part`` and ``replies_before``, plus per-conversation totals."""
    is_reply = F.col("t.role") == template.target_role
    last_turn = F.max(F.struct("t.turn", "t.role"))
    counts_df = rows.groupBy("conv_id", "block").agg(
        F.count_if(is_reply).alias("n_replies"),
        (last_turn["role"] != template.target_role).alias("ends_open"),
    )
    running_window = Window.partitionBy("conv_id").orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_unanswered = (F.last("ends_open").over(full_window) & keep_unanswered).cast("int")
    return counts_df.select(
        "conv_id",
        "block",
        (F.row_number().over(running_window) - 1).alias("part"),
        F.count("*").over(full_window).alias("n_parts"),
        (F.sum("n_replies").over(running_window) - F.col("n_replies")).alias(
            "replies_before"
        ),
        (F.sum("n_replies").over(full_window) + n_unanswered).alias("n_examples"),
    )


def _map_rows(
    df: DataFrame, function: Callable[[Iterable[dict]], Iterator[dict]]
) -> DataFrame:
    """Stream each partition's rows through ``function``. Omitted output columns become null."""
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for chunk in batched(function(rows), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(apply, schema)


def _preaggregate_complete_conversations(parts: Iterable[dict]) -> Iterator[dict]:
    """Summarize complete single-part conversations map-side to avoid shuffling their text."""
    for (conv_id, n_parts), group in groupby(parts, itemgetter("conv_id", "n_parts")):
        if n_parts == 1:
            group = list(group)
            if [part["example"] for part in group] == list(
                range(group[0]["n_examples"])
            ):
                group = [{"conv_id": conv_id, "summary": _summarize_parts(group)}]
        yield from group


def _summarize_conversations(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, group in groupby(parts, itemgetter("conv_id")):
        first = next(group)
        yield {
            "conv_id": conv_id,
            "summary": first["summary"] or _summarize_parts(chain([first], group)),
        }


def _summarize_parts(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = 0
    for part in parts:
        turns = part["turns"] or []
        loss_text = part["loss"] or ""
        turns_hash.update("".join(turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
    }
