"""A tokenizer vocabulary as plain lists, and the runs that no piece crosses."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Leading spaces with what follows them.  No piece has a space after another
#: character, so merges and paths never cross from one run into the next.
RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


def runs(text: str) -> list[str]:
    """The runs of a text, with spaces written as pieces write them and one put in front."""
    return RUNS(SPACE + text.replace(" ", SPACE)) if text else []


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id; small enough (one row per piece) to travel with every task."""

    pieces: list[str]
    scores: list[float]
    special: frozenset[int]  # unknown and control pieces, which no text is encoded to
    bytes_of: dict[int, int] = field(default_factory=dict)  # id of a byte piece -> its byte

    @staticmethod
    def read(model_file: str) -> Vocabulary:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that hold a space after another character are not supported")
        return Vocabulary(
            pieces,
            [model.get_score(i) for i in ids],
            frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i)),
            {i: int(pieces[i][3:5], 16) for i in ids if model.is_byte(i)},
        )

    def text_pieces(self) -> dict[str, int]:
        """The ids of the pieces that match text."""
        return {p: i for i, p in enumerate(self.pieces) if i not in self.special and i not in self.bytes_of}
