"""SentencePiece encoding that runs the model once per distinct word instead of once per text."""

from __future__ import annotations

import numpy as np
from sentencepiece import SentencePieceProcessor

from thermalake.llm.piece_encoder import PieceEncoder

SPACE = "▁"  # how pieces write a space


class SentencePieceEncoder(PieceEncoder):
    """Encodes texts that start with the space which the model adds to every text.

    A text is cut before each run of spaces and around line breaks. No piece of the vocabulary reaches over such a
    cut (else texts are encoded whole), so the ids of a text are those of its parts in a row.
    """

    def __init__(self, path: str, keep: int = 1_000_000, run_bytes: int = 1 << 19):
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.added, self.keep, self.run_bytes = [], keep, run_bytes
        self.by_piece = not any(SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1 for p in self.pieces)
        # What comes before a part that starts without a space, so that the model's own space stays apart from it.
        self.lead = len(self.model.encode("\n"))
        self._forget()

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        spaced = np.array([p[0] == " " for p in pieces])
        coded = self.model.encode([p[1:] if s else "\n" + p for p, s in zip(pieces, spaced)], num_threads=1)
        lone = [self.model.piece_to_id(SPACE)]
        return [lone if p == " " else ids if s else ids[self.lead :] for p, s, ids in zip(pieces, spaced, coded)]

    def _starts(self, points: np.ndarray, kind: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        space, line = points == 0x20, points == 0x0A
        cut = space | line
        cut[1:] &= ~space[:-1] | line[1:]
        cut[1:] |= line[:-1]
        cut[text_starts] = True
        return np.flatnonzero(cut)

    def _whole(self, text: str) -> np.ndarray:
        return np.asarray(self.model.encode(text[1:]), np.uint32)
