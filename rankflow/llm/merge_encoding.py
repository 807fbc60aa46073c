"""Encodes texts with a merge-type piece vocabulary, and decodes them again.

Each run of characters starts as single symbols.  An agenda holds every adjacent
pair whose joined text is a piece, ordered by the piece's score and then from left
to right; the top pair is merged and its new neighbours are added until the agenda
is empty.  Symbols that are no piece become byte pieces.

The sentencepiece library works out every text again; a difference ends the job.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rankflow.llm.corpus import slices
from rankflow.llm.vocabulary import SPACE, Vocabulary, runs

KEPT_RUNS = 250_000  # encoded runs that a task remembers before it forgets those not seen since as many others
SHORT = 48  # characters; in shorter runs, looking through all pairs beats keeping them in a heap
NO_PIECE = float("inf")


class MergeEncoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ids = vocabulary.text_pieces()
        self.order = {p: -vocabulary.scores[i] for p, i in self.ids.items()}
        self.byte_ids = {b: i for i, b in vocabulary.bytes_of.items()}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, run: str) -> list[int]:
        """The piece ids of one run."""
        found: list[int] = []
        for symbol in self._merge_short(run) if len(run) <= SHORT else filter(None, self._merge_long(run)):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.byte_ids[b] for b in symbol.encode()]
        return found

    def _merge_short(self, run: str) -> list[str]:
        """The merged symbols; the agenda is a list of the order of each pair."""
        order, symbols = self.order.get, list(run)
        agenda = [order(run[i : i + 2], NO_PIECE) for i in range(len(run) - 1)]
        while agenda and (best := min(agenda)) < NO_PIECE:
            i = agenda.index(best)
            symbols[i] = piece = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = order(symbols[i - 1] + piece, NO_PIECE)
            if i < len(agenda):
                agenda[i] = order(piece + symbols[i + 1], NO_PIECE)
        return symbols

    def _merge_long(self, run: str) -> list[str]:
        """The merged symbols and empty ones between them; the agenda is a heap."""
        order, symbols, count = self.order, list(run), len(run)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        agenda = [(order[p], i, i + 1, p) for i in range(count - 1) if (p := run[i : i + 2]) in order]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != piece or not symbols[left]:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = piece, ""
            follower = after[left] = after[right]
            if follower < count:
                before[follower] = left
                if (p := piece + symbols[follower]) in order:
                    heapq.heappush(agenda, (order[p], left, follower, p))
            if (leader := before[left]) >= 0 and (p := symbols[leader] + piece) in order:
                heapq.heappush(agenda, (order[p], leader, left, p))
        return symbols

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        parts, known = runs(text), self.known
        missing = set(parts).difference(known)
        if missing and len(known) > KEPT_RUNS:
            self.known, self.older = {}, known
            known = self.known
            missing = set(parts)
        for run in missing:
            known[run] = self.older.get(run) or array("i", self.merge(run)).tobytes()
        return b"".join(map(known.__getitem__, parts))


_ENCODERS: dict[int, MergeEncoder] = {}


def _encoder(vocabulary: Vocabulary) -> MergeEncoder:
    """The encoder of a vocabulary, with the runs that earlier tasks of this Python worker have merged."""
    key = hash((tuple(vocabulary.pieces), tuple(vocabulary.scores)))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = MergeEncoder(vocabulary)
    return _ENCODERS[key]


class PieceDecoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        said = [
            b"" if i in vocabulary.special else bytes([vocabulary.bytes_of[i]]) if i in vocabulary.bytes_of else p.replace(SPACE, " ").encode()
            for i, p in enumerate(vocabulary.pieces)
        ]
        self.sizes = np.array([len(s) for s in said], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.said = np.frombuffer(b"".join(said), np.uint8)
        self.spaced = np.array([p.startswith(SPACE) for p in vocabulary.pieces])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one list of ids; the space put in front when encoding goes."""
        if not len(ids):
            return b""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        text = self.said[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()
        return text[1:] if self.spaced[ids[0]] else text


class _Checked:
    """Encodes and decodes Arrow batches, and compares the results with those of the sentencepiece library."""

    def __init__(self, model_file: str) -> None:
        self.vocabulary, self.model = Vocabulary.read(model_file), Path(model_file).read_bytes()

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = _encoder(self.vocabulary), SentencePieceProcessor(model_proto=self.model)
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [encoder.encode(text) for text in texts]
            for row, (ids, own) in enumerate(zip(library.encode_as_numpy(texts, num_threads=1), found, strict=True)):
                if ids.tobytes() != own:
                    raise ValueError(f"sentencepiece has other ids for document {batch.column('id')[row]}")
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, library = PieceDecoder(self.vocabulary), SentencePieceProcessor(model_proto=self.model)
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy(), np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
            texts = [decoder.decode(flat[a:b]).decode("utf-8", "replace") for a, b in zip(np.r_[0, ends], ends, strict=False)]
            for row, (a, b) in enumerate(zip(np.r_[0, ends], ends, strict=False)):
                if a < b and library.decode(flat[a:b].tolist()) != texts[row]:
                    raise ValueError(f"sentencepiece decodes another text for document {batch.column('id')[row]}")
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, pa.array(texts, pa.string())], ["id", "ids", "text"])


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))


def encoded(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids``: the piece ids of every whole text; empty and null texts have none.

    Fails if the sentencepiece library has other ids for a text.
    """
    return _texts(docs, id_column, text_column).mapInArrow(_Checked(model_file).encode, "id long, ids array<int>")


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` (``id, ids``) with the ``text`` that each list of ids stands for.

    Fails if the sentencepiece library decodes another text.
    """
    return rows.select("id", "ids").mapInArrow(_Checked(model_file).decode, "id long, ids array<int>, text string")


def encoded_and_decoded(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids, text``: as ``decoded`` after ``encoded``, with both steps in the same Python worker."""
    both = _Checked(model_file)
    return _texts(docs, id_column, text_column).mapInArrow(lambda batches: both.decode(both.encode(batches)), "id long, ids array<int>, text string")


def disagreements(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` of every document whose ids or decoded text differ from those of the sentencepiece library."""
    vocabulary = Vocabulary.read(model_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, encoder, decoder = SentencePieceProcessor(model_file=model_file), MergeEncoder(vocabulary), PieceDecoder(vocabulary)
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            own = [np.frombuffer(encoder.encode(text), np.int32) for text in texts]
            theirs = library.encode(texts, num_threads=1)
            differ = [list(a) != b or decoder.decode(a).decode("utf-8", "replace") != library.decode(b) for a, b in zip(own, theirs, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(differ, pa.bool_()))], ["id"])

    return _texts(docs, id_column, text_column).mapInArrow(of_batches, "id long")
