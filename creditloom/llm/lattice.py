"""Encode words as piece ids over a relational lattice, using only DataFrame functions.

Every substring of bounded length is exploded and joined to the piece table; the matches are the
edges of the word's lattice. They are grouped by word, and a Viterbi fold collects the *selected
edges*: those that improve on the best path to their end position. A second fold backtracks through
them to recover the best path.

Under a unigram model the best path has the highest sum of scores. BPE scores only define the merge
order, so summing them would select different pieces than the model does. For BPE, an edge instead
replaces the current best edge if it is the merge that consumes it, which makes the best path to
each position the BPE encoding of that prefix.

Spark evaluates folds in interpreted mode, where nested values are slow, so each edge is packed into
one long. From the highest bits down it holds the end position, length, piece id and piece rank.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.expressions import constant
from creditloom.llm.piece_model import PieceModel

_END_SHIFT, _SIZE_SHIFT, _ID_SHIFT = 52, 42, 21
# Mask for an id or rank. Also a sentinel: an unknown character as an id, any character as a rank.
_FIELD_MASK = (1 << _ID_SHIFT) - 1
_UNKNOWN_CHAR_EDGE = 1 << _SIZE_SHIFT | _FIELD_MASK << _ID_SHIFT | _FIELD_MASK


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column to distinct rows with a ``word`` of 1 to 1,023 characters.

    The piece table is bounded by the vocabulary size, so it is broadcast. If the input is already
    partitioned by word, the edges are grouped without a shuffle.
    """
    pieces = F.broadcast(words.sparkSession.createDataFrame(_build_piece_table(model)))
    end = F.col("end")
    size = F.col("size")
    max_size = F.lit(max(map(len, model.ids)))
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.least(end, max_size))))
        .withColumn("piece", F.substring("word", end - size + 1, size))
    )
    matches = substrings.join(pieces, "piece", "left").filter(
        F.isnotnull("code") | (size == 1)
    )
    end_bits = F.shiftleft(end.cast("long"), _END_SHIFT)
    code = (end_bits + F.coalesce("code", F.lit(_UNKNOWN_CHAR_EDGE))).alias("code")

    def collect_edges(**extra_columns: Column) -> Column:
        fields = (column.alias(name) for name, column in extra_columns.items())
        return F.sort_array(F.collect_list(F.struct(code, *fields)))

    if model.parts is None:
        selected = _select_unigram_edges(
            collect_edges(score=F.coalesce("score", F.lit(model.unknown_score)))
        )
    else:
        selected = _select_bpe_edges(
            collect_edges(
                left=end_bits + F.col("left"), right=end_bits + F.col("right")
            )
        )
    paths = matches.groupBy(words.columns).agg(_backtrack_path(selected).alias("path"))
    return paths.select(
        *words.columns, _path_to_token_ids(F.col("path"), model.byte_ids).alias("ids")
    )


def _build_piece_table(model: PieceModel) -> pa.Table:
    """Pack each piece as an edge ending at 0, with its unigram score or its two BPE merge edges."""
    sorted_scores = sorted(set(model.scores.values()), reverse=True)
    ranks = {score: rank for rank, score in enumerate(sorted_scores)}

    def pack_edge(piece: str) -> int:
        rank = ranks[model.scores[piece]] if len(piece) > 1 else _FIELD_MASK
        return (
            len(piece) << _SIZE_SHIFT
            | model.ids.get(piece, _FIELD_MASK) << _ID_SHIFT
            | rank
        )

    columns = {"piece": list(model.ids), "code": list(map(pack_edge, model.ids))}
    if model.parts is None:
        return pa.table(
            columns | {"score": [model.scores[piece] for piece in model.ids]}
        )
    merges = [model.parts.get(piece) for piece in model.ids]
    left_edges = [
        parts and pack_edge(parts[0]) - (len(parts[1]) << _END_SHIFT)
        for parts in merges
    ]
    right_edges = [parts and pack_edge(parts[1]) for parts in merges]
    return pa.table(columns | {"left": left_edges, "right": right_edges})


def _select_bpe_edges(edges: Column) -> Column:
    """Select the edges that improve on the best path under a BPE model.

    A single character is always selected. A merge is selected if its right part is the current best
    edge, and its left part was selected and not consumed by a merge of the same or a lower rank.
    """

    def relax(selected: Column, edge: Column) -> Column:
        # If the left part was never selected, this returns the initial sentinel, which has rank 0.
        after_left = selected[F.array_position(selected, edge["left"])]
        is_left_available = after_left.bitwiseAND(_FIELD_MASK) > edge[
            "code"
        ].bitwiseAND(_FIELD_MASK)
        is_selected = (
            F.isnull(edge["left"])
            | (F.element_at(selected, -1) == edge["right"]) & is_left_available
        )
        return F.when(is_selected, F.array_append(selected, edge["code"])).otherwise(
            selected
        )

    return F.aggregate(edges, F.array(F.lit(0).cast("long")), relax)


def _select_unigram_edges(edges: Column) -> Column:
    """Select edges whose path scores at least the current best, so the longer piece wins ties."""

    def make_state(scores: Column, selected: Column) -> Column:
        return F.struct(scores.alias("scores"), selected.alias("leaders"))

    def relax(state: Column, edge: Column) -> Column:
        scores = state["scores"]
        end = _edge_end(edge["code"]).cast("int")
        score = scores[_edge_start(edge["code"])] + edge["score"]
        selected = F.array_append(state["leaders"], edge["code"])
        updated_state = make_state(
            F.array_append(F.slice(scores, 1, end), score), selected
        )
        return F.when(score < F.get(scores, end), state).otherwise(updated_state)

    initial_state = make_state(F.array(F.lit(0.0)), F.array(F.lit(0).cast("long")))
    return F.aggregate(edges, initial_state, relax)["leaders"]


def _backtrack_path(selected_edges: Column) -> Column:
    """Backtrack from the end of the word, taking the last selected edge at each piece boundary."""

    def prepend_edge(path: Column, edge: Column) -> Column:
        is_off_path = _edge_end(edge) != _edge_start(F.get(path, 0))
        return F.when(is_off_path | (edge == 0), path).otherwise(
            F.array_prepend(path, edge)
        )

    return F.aggregate(
        F.reverse(selected_edges), F.array().cast("array<long>"), prepend_edge
    )


def _path_to_token_ids(path: Column, byte_ids: list[int]) -> Column:
    """Convert a path to token ids, falling back to UTF-8 byte ids for unknown characters."""

    def edge_to_ids(edge: Column) -> Column:
        char_bytes = F.substring("word", _edge_end(edge).cast("int"), 1).cast("binary")

        def lookup_byte_id(position: Column) -> Column:
            byte = F.conv(F.hex(F.substring(char_bytes, position, 1)), 16, 10).cast(
                "int"
            )
            return constant(byte_ids, "array<int>")[byte]

        piece_id = F.shiftright(edge, _ID_SHIFT).bitwiseAND(_FIELD_MASK)
        fallback_ids = F.transform(
            F.sequence(F.lit(1), F.length(char_bytes)), lookup_byte_id
        )
        return F.when(piece_id == _FIELD_MASK, fallback_ids).otherwise(
            F.array(piece_id.cast("int"))
        )

    return F.flatten(F.transform(path, edge_to_ids))


def _edge_end(edge: Column) -> Column:
    return F.shiftright(edge, _END_SHIFT)


def _edge_start(edge: Column) -> Column:
    size = F.shiftright(edge, _SIZE_SHIFT).bitwiseAND(
        (1 << _END_SHIFT - _SIZE_SHIFT) - 1
    )
    return _edge_end(edge) - size
