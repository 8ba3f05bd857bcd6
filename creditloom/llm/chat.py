"""Format chat logs as training text, dropping partial snapshots of longer conversations.

A service that logs the full history with every request stores each chat many times, each snapshot
a prefix of the next. Every turn gets a rolling hash of the conversation up to that turn. A
conversation whose final hash matches a proper prefix of another is a snapshot and is removed by an
anti-join. Deduplication uses only the hashes, so the text is shuffled just once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 10_000
_PART_KEY = ("conv_id", "part")
_HASH_LANES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and role settings for rendering turns. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    missing_role: str = "unknown"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render a log of (conv_id, turn, role, text), dropping prefix snapshots.

    Returns conv_id, part, n_turns, n_copies (the number of identical conversations), text and
    trained_spans: the zero-based start and end offsets, in code points, of each turn of the trained
    role, including its closing delimiter. Each row covers ``turns_per_part`` turn numbers, so a
    typical conversation is one row with part 0 and a very long one is split across rows and tasks.

    Conversations are compared by role and text in turn order, and the smallest conv_id is kept
    among duplicates. Duplicate rows count once. Distinct rows with the same turn number are all
    kept and ordered deterministically by content, and null turn numbers sort first. Null text is
    treated as empty, and a null role defaults to the template's ``missing_role``. Rows with a null
    conv_id are dropped. Other columns are ignored, and empty input produces empty output.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalized_df = turns_df.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "digest"
        ),
        role.alias("role"),
        text.alias("text"),
    )
    maximal_parts_df = _filter_maximal_parts(
        _compute_prefix_hashes(normalized_df.drop("role", "text").distinct())
    )
    parts_df = normalized_df.groupBy(*_PART_KEY).agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
    )
    return parts_df.join(maximal_parts_df, list(_PART_KEY)).select(
        *_PART_KEY,
        F.size("turns").alias("n_turns"),
        "n_copies",
        _render_turns(F.col("turns"), template).alias("text"),
        _compute_training_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute 128-bit hashes of the prefix ending at each turn and of the full conversation.

    The rolling hash is computed within each part, then combined with the hashes of preceding parts.
    """
    turn_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "digest")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_hashes_df = turns_df.withColumn(
        "position", F.row_number().over(turn_window)
    ).select(
        *_PART_KEY,
        "position",
        F.struct(
            *(
                agg.over(cumulative_window)
                for agg in _rolling_hash_aggregates("position", "digest")
            )
        ).alias("hash"),
    )
    parts_df = rolling_hashes_df.groupBy(*_PART_KEY).agg(
        F.collect_list("hash").alias("hashes"),
        F.max_by("hash", "position").alias("closing"),
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    conversation_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_carry_df = parts_df.withColumn(
        "carry",
        F.struct(
            *(
                agg.over(preceding_window)
                for agg in _rolling_hash_aggregates("part", "closing")
            )
        ),
    )
    return with_carry_df.select(
        *_PART_KEY,
        F.transform(
            "hashes", lambda local_hash: _combine_hashes("carry", local_hash)
        ).alias("prefixes"),
        F.last(_combine_hashes("carry", F.col("closing")))
        .over(conversation_window)
        .alias("chat"),
    )


def _rolling_hash_aggregates(position_col: str, content_col: str) -> list[Column]:
    return [
        F.bit_xor(F.xxhash64(F.lit(lane), position_col, content_col))
        for lane in _HASH_LANES
    ]


def _combine_hashes(carry_col: str, local_hash: Column) -> Column:
    return F.struct(
        *(
            F.xxhash64(F.lit(lane), carry_col, local_hash).alias(lane)
            for lane in _HASH_LANES
        )
    )


def _filter_maximal_parts(parts_df: DataFrame) -> DataFrame:
    """Keep the parts of deduplicated conversations that are not a proper prefix of another.

    Both sides of the anti-join are deduplicated first, so common chats or prefixes cause no skew.
    """
    unique_chats_df = parts_df.groupBy("chat", "part").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefixes_df = parts_df.select(
        F.explode(F.array_remove("prefixes", F.col("chat"))).alias("chat")
    )
    return unique_chats_df.join(prefixes_df.distinct(), "chat", "left_anti").drop(
        "chat"
    )


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            _render_turn_header(turn, template),
            turn["text"],
            F.lit(template.after_text),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _compute_training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_turn_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.after_text)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_acc, accumulate_spans)["spans"]
