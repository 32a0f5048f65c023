"""Split conversations at turn boundaries into training windows that fit a token budget.

Every window repeats the conversation's system turn and recent history before its new turns. The
loss mask covers only new assistant turns, so each response contributes to the loss exactly once.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendmill.llm import chat_template as template
from spendmill.llm.documents import text_or_empty
from spendmill.llm.prefix_sums import with_prefix_sum
from spendmill.llm.tokenizing import TokenizerFile
from spendmill.llm.workers import Batches, map_batches, iter_text_chunks
from spendmill.operators.joins import lookup
from spendmill.sources.scratch import materialize

_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, repeated_turns long, new_turns long, n_tokens long, "
    "over_budget boolean, is_last boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: `tokens` in total, with history capped at `history_turns` and `history_tokens`.

    A window also ends after every `segment_turns` turns of a conversation. Segments are processed
    independently, which bounds how much of a conversation a task holds in memory.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 1024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than segment_turns"
            )


def build_chat_windows(
    turns: DataFrame, tokenizer: TokenizerFile, budget: WindowBudget | None = None
) -> DataFrame:
    """Build one row per training window from rows of `conv_id`, `turn`, `role` and `text`.

    A window's `text` contains `repeated_turns` followed by `new_turns`. `first_turn` is the
    zero-based index of the first new turn in the conversation. `loss_spans` are code point ranges
    in `text`, and `is_last` flags the conversation's final window.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept, a null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Only a
    first turn with role `system` counts as the system turn. Turns are never split: one that doesn't
    fit alongside the system turn gets a window flagged `over_budget`. Other columns are ignored,
    and empty input produces empty output.
    """
    budget = budget or WindowBudget()
    conversation = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    segments = _assign_segments(
        turns.select(conversation, "turn", role, text_or_empty()), budget
    )
    flattened = segments.select("conversation.conv_id", "*").drop("conversation")
    partition_keys = ["conv_id", "segment"]
    ordered = flattened.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "position", *_turn_order()
    )
    build_windows = partial(
        _build_window_batches,
        tokenizer=tokenizer,
        budget=budget,
        schema=_ddl_to_arrow_schema(_WINDOW_SCHEMA),
    )
    return map_batches(ordered, build_windows, _WINDOW_SCHEMA)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse windows into one digest row per conversation, to validate against the original turns.

    `turns_sha256` covers `role\\ntext\\n` of each new turn, and `loss_sha256` covers the unescaped
    text in the loss spans. Hashing is sequential, so windows are streamed one at a time.

    Windows may arrive in any order. Conversations that are complete and ordered within a partition
    are hashed map-side, so for `build_chat_windows` output, only the text of very long
    conversations is shuffled again.
    """
    ddl = f"{_WINDOW_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"
    digest_map_side = partial(
        _digest_complete_conversations, schema=_ddl_to_arrow_schema(ddl)
    )
    partially_digested = map_batches(
        windows.select(_ddl_to_arrow_schema(_WINDOW_SCHEMA).names), digest_map_side, ddl
    )
    ordered = partially_digested.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(
        ordered,
        partial(_digest_windows, schema=_ddl_to_arrow_schema(_DIGEST_SCHEMA)),
        _DIGEST_SCHEMA,
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Emit each turn once per `segment` that uses it. Only long conversations get a `position`."""
    segment_size = budget.segment_turns
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.where(F.col("count") > segment_size), "long-conversations"
    )
    null_long = F.lit(None).cast("long")
    single_segment_columns = {
        "segment": F.lit(0).cast("long"),
        "position": null_long,
        "count": null_long,
    }
    if long_conversations.isEmpty():
        return turns.withColumns(single_segment_columns)

    long_conv_turns = lookup(turns, long_conversations, "conversation", "inner")
    numbered = with_prefix_sum(
        long_conv_turns, ["conversation"], _turn_order(), F.lit(1), "position"
    )
    last_segment = F.expr(
        "IF(position = 0 AND role = 'system', count - 1, "
        f"least(position + {budget.history_turns}, count - 1)) DIV {segment_size}"
    )
    segment = F.explode(
        F.sequence(F.expr(f"position DIV {segment_size}"), last_segment)
    )
    short_conv_turns = lookup(
        turns, long_conversations, "conversation", "left_anti"
    ).withColumns(single_segment_columns)
    return short_conv_turns.unionByName(numbered.withColumn("segment", segment))


def _build_window_batches(
    batches: Batches, tokenizer: TokenizerFile, budget: WindowBudget, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    segments = groupby(
        _count_turn_tokens(batches, tokenizer), itemgetter("conv_id", "segment")
    )
    windows = (
        window
        for _, turns in segments
        for window in _build_segment_windows(list(turns), budget)
    )
    return _to_record_batches(windows, schema)


def _count_turn_tokens(batches: Batches, tokenizer: TokenizerFile) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches):
        turns = chunk.to_pylist()
        bodies = [
            template.format_turn_body(turn["role"], turn["text"]) for turn in turns
        ]
        _, lengths = tokenizer.encode(pa.array(bodies, pa.string()))
        for turn, body, length in zip(turns, bodies, lengths.tolist(), strict=True):
            yield turn | {"body": body, "tokens": length + template.MARKER_TOKENS}


def _build_segment_windows(turns: list[dict], budget: WindowBudget) -> Iterator[dict]:
    """Split a segment into windows. Leading turns from earlier segments serve only as context."""
    first_position = turns[0]["segment"] * budget.segment_turns
    n_overlap = sum((turn["position"] or 0) < first_position for turn in turns)
    n_system = int(turns[0]["role"] == "system" and not turns[0]["position"])
    token_offsets = list(accumulate((turn["tokens"] for turn in turns), initial=0))
    is_last_segment = (
        turns[-1]["count"] is None or turns[-1]["position"] == turns[-1]["count"] - 1
    )

    start = n_overlap
    while start < len(turns):
        system_end = min(n_system, start)
        available_tokens = budget.tokens - token_offsets[system_end]
        # The first new turn takes priority over history.
        history_budget = min(
            budget.history_tokens, available_tokens - turns[start]["tokens"]
        )
        min_history_start = max(start - budget.history_turns, system_end)
        history_start = bisect_left(
            token_offsets,
            token_offsets[start] - history_budget,
            min_history_start,
            start,
        )
        stop = max(
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        window = _render_window(
            turns[:system_end] + turns[history_start:start], turns[start:stop]
        )
        yield window | {
            "first_turn": first_position + start - n_overlap,
            "over_budget": window["n_tokens"] > budget.tokens,
            "is_last": is_last_segment and stop == len(turns),
        }
        start = stop


def _render_window(repeated_turns: list[dict], new_turns: list[dict]) -> dict:
    turns = repeated_turns + new_turns
    parts = [template.TURN_START + turn["body"] + template.TURN_END for turn in turns]
    starts = accumulate(map(len, parts), initial=0)
    spans = [
        {
            "start": start + part.index("\n") + 1,
            "end": start + len(part) - len(template.TURN_END),
        }
        for turn, part, start in islice(
            zip(turns, parts, starts), len(repeated_turns), None
        )
        if turn["role"] == "assistant"
    ]
    return {
        "conv_id": new_turns[0]["conv_id"],
        "repeated_turns": len(repeated_turns),
        "new_turns": len(new_turns),
        "n_tokens": sum(turn["tokens"] for turn in turns),
        "text": "".join(parts),
        "loss_spans": spans,
    }


def _group_by_conversation(
    batches: Batches,
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    windows = (
        window for chunk in iter_text_chunks(batches) for window in chunk.to_pylist()
    )
    return groupby(windows, itemgetter("conv_id"))


def _digest_complete_conversations(
    batches: Batches, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Reduce each complete conversation to one `digest` row; pass other windows through."""

    def iter_rows() -> Iterator[dict]:
        for conv_id, group in _group_by_conversation(batches):
            for windows in batched(group, _ROWS_PER_BATCH):
                if _is_complete_conversation(windows):
                    yield {
                        "conv_id": conv_id,
                        "text": "",
                        "digest": _digest_conversation(conv_id, windows),
                    }
                else:
                    yield from windows

    return _to_record_batches(iter_rows(), schema)


def _is_complete_conversation(windows: Sequence[dict]) -> bool:
    starts = accumulate((window["new_turns"] for window in windows), initial=0)
    is_contiguous = all(
        window["first_turn"] == start for window, start in zip(windows, starts)
    )
    return is_contiguous and windows[-1]["is_last"]


def _digest_windows(batches: Batches, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    digests = (
        _digest_conversation(*conversation)
        for conversation in _group_by_conversation(batches)
    )
    return _to_record_batches(digests, schema)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "n_windows": 0,
    }
    for window in windows:
        if precomputed := window.get("digest"):
            return precomputed
        for role, text in template.parse_turns(window["text"])[
            window["repeated_turns"] :
        ]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            row["loss_chars"] += len(target)
        row["formatted_chars"] += len(window["text"])
        row["n_windows"] += 1
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)
