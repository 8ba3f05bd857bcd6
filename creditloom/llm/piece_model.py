"""Load a SentencePiece model's vocabulary and pre-tokenize texts into words."""

import math
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from creditloom.llm import arrays

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A unigram model scores an unknown character this far below its least likely piece.
_UNKNOWN_PENALTY = 10.0
# Contains a double space, a tab and a ligature, so any normalizer would change it.
_NORMALIZER_PROBE = "A  b\t\N{LATIN SMALL LIGATURE FI} "


class PieceModel(NamedTuple):
    """A parsed SentencePiece model, with the space marker replaced by a plain space throughout.

    ``ids`` maps each piece the encoder can emit to its id. ``parts`` maps each BPE piece to the
    pair merged to form it, and is None for a unigram model. ``surfaces`` holds the bytes each id
    decodes to, and ``joinable`` is a mask of the byte pairs that may be adjacent within a piece.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    parts: dict[str, tuple[str, str]] | None
    unknown_score: float
    surfaces: pa.Array
    byte_ids: list[int]
    joinable: np.ndarray
    serialized: bytes


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE or unigram model with byte fallback and no normalization but a leading space."""
    with open(path, "rb") as file:
        return _parse_piece_model(file.read())


def split_words(texts: pa.Array, joinable: np.ndarray) -> arrays.WordSpans:
    """Split texts into contiguous words that no piece spans, so each encodes independently."""
    normalized = pc.replace_substring(texts, SPACE_MARKER, " ")
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", normalized, " ")
    )
    data, text_offsets = arrays.to_utf8_buffers(prefixed)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return arrays.WordSpans(
        data,
        word_offsets[:-1],
        word_offsets[1:],
        np.searchsorted(word_offsets, text_offsets),
    )


@lru_cache(maxsize=2)
def _parse_piece_model(serialized: bytes) -> PieceModel:
    model = SentencePieceProcessor(model_proto=serialized)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    all_ids = range(model.get_piece_size())
    ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_token_checks)
    }
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
    normalized_probe = model.normalize(_NORMALIZER_PROBE).replace(SPACE_MARKER, " ")
    if normalized_probe != f" {_NORMALIZER_PROBE}" or not all(
        map(model.is_byte, byte_ids)
    ):
        raise ValueError("The model must have byte fallback and no normalizer.")

    surfaces = {piece_id: model.decode([piece_id]).encode() for piece_id in all_ids}
    surfaces |= {piece_id: piece.encode() for piece, piece_id in ids.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    parts = None
    if _is_bpe(model):
        parts = {
            piece: merge for piece in ids if (merge := _find_last_merge(piece, scores))
        }
        ids = {
            piece: piece_id
            for piece, piece_id in ids.items()
            if len(piece) == 1 or piece in parts
        }
    return PieceModel(
        ids=ids,
        scores=scores,
        parts=parts,
        unknown_score=min(scores.values()) - _UNKNOWN_PENALTY,
        surfaces=pa.array(surfaces.values(), pa.binary()),
        byte_ids=byte_ids,
        joinable=_build_joinable_mask(ids),
        serialized=serialized,
    )


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect BPE by its lack of n-best encoding, as the library does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _find_last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Return the final pair that BPE merges to form ``piece``, or None if no merge produces it."""
    symbols = list(piece)
    while len(symbols) > 2:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_index = merge_scores.index(max(merge_scores))
        if merge_scores[best_index] == -math.inf:
            return None
        if merge_scores[best_index] < scores[piece]:
            raise ValueError(f"The piece {piece!r} ranks before one of its parts.")
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]
    return (symbols[0], symbols[1]) if len(symbols) == 2 else None


def _build_joinable_mask(pieces: Iterable[str]) -> np.ndarray:
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
        joinable[left.encode()[-1], right.encode()[0]] = True
    return joinable.ravel()
