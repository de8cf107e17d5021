"""Load a SentencePiece vocabulary and prepare it for lattice search."""

import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_WORD_CHARS = 256

_SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
_CHARS_PER_STEP = 16
_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair encoding (BPE) model with byte fallback. Pieces contain literal spaces.

    ``table`` holds each ``piece``, its ``id`` and the ``merges`` that build it. A merge is encoded
    as the rank of its result times ``MAX_WORD_CHARS``, plus the offset of the boundary it removes,
    so merges sort in the order BPE applies them. ``surfaces`` maps each ID to its bytes.
    """

    table: pa.Table
    surfaces: pa.Array
    first_byte_id: int
    prefix: str

    def ranks(self) -> dict[str, int]:
        """Return the rank of each multi-character piece, taken from its final merge."""
        pieces = zip(self.table["piece"].to_pylist(), self.table["merges"].to_pylist())
        return {
            piece: merges[-1] // MAX_WORD_CHARS for piece, merges in pieces if merges
        }


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Lossy models, which normalize text or lack byte fallback, are
    rejected.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    proto = ModelProto.FromString(file.read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if trainer.model_type != TrainerSpec.BPE or not trainer.byte_fallback:
        raise ValueError(f"{file} is not a byte-pair model with byte fallback")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError(f"{file} normalises text")
    if any(piece.type == _Piece.USER_DEFINED for piece in proto.pieces):
        raise ValueError(f"{file} has user-defined symbols")
    if any(len(piece.piece) > MAX_WORD_CHARS for piece in proto.pieces):
        raise ValueError(f"{file} has pieces of over {MAX_WORD_CHARS} characters")

    surfaces = list(map(_piece_to_bytes, proto.pieces))
    piece_ids = [
        piece_id
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == _Piece.NORMAL
    ]
    scores = {
        surfaces[piece_id].decode(): proto.pieces[piece_id].score
        for piece_id in piece_ids
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    table = pa.table(
        {
            "piece": list(ranks),
            "id": pa.array(piece_ids, pa.int32()),
            "merges": pa.array(
                [_derive_merges(piece, ranks) for piece in ranks], pa.list_(pa.int32())
            ),
        }
    )
    first_byte_id = next(
        i for i, piece in enumerate(proto.pieces) if piece.type == _Piece.BYTE
    )
    prefix = " " if normalizer.add_dummy_prefix else ""
    return PieceModel(table.drop_null(), pa.array(surfaces), first_byte_id, prefix)


def find_piece_boundaries(text: str, ranks: dict[str, int]) -> Sequence[int]:
    """Return the offsets where a text of any length can be split without changing its encoding.

    Both endpoints are included. A piece sequence is the BPE encoding of its text if and only if
    every adjacent pair is (van Antwerpen and Neubeck, 2024). The text is therefore processed a few
    characters at a time, re-merging only the trailing pieces and backtracking until the first of
    them is unchanged.
    """

    @lru_cache(maxsize=1024)
    def find_piece_ends(suffix: str) -> list[int]:
        return _merge_greedily(suffix, ranks)[0][1:]

    boundaries = array("q", [0])
    while boundaries[-1] < len(text):
        stop = boundaries[-1] + _CHARS_PER_STEP
        for n_retained in range(max(len(boundaries) - 1, 1), 0, -1):
            start = boundaries[n_retained - 1]
            ends = find_piece_ends(text[start:stop])
            if n_retained == 1 or start + ends[0] == boundaries[n_retained]:
                break
        boundaries[n_retained:] = array("q", (start + end for end in ends))
    return boundaries


def _piece_to_bytes(piece: _Piece) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return (
        piece.piece.replace(_SPACE_SYMBOL, " ").encode()
        if piece.type == _Piece.NORMAL
        else b""
    )


def _derive_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the merges that build a piece from its characters, or None if it is unreachable."""
    boundaries, merges = _merge_greedily(piece, ranks)
    return (
        [rank * MAX_WORD_CHARS + offset for rank, offset in merges]
        if len(boundaries) == 2
        else None
    )


def _merge_greedily(
    text: str, ranks: dict[str, int]
) -> tuple[list[int], list[tuple[int, int]]]:
    """Apply BPE to a short text and return its piece boundaries and each merge's rank and offset."""
    boundaries = list(range(len(text) + 1))
    merges = []
    while candidates := [
        (ranks[text[start:end]], offset)
        for (start, offset), (_, end) in pairwise(pairwise(boundaries))
        if text[start:end] in ranks
    ]:
        merges.append(min(candidates))
        boundaries.remove(merges[-1][1])
    return boundaries, merges
