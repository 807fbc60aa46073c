"""Counts the pieces of the best unigram segmentation without building it.

An Aho-Corasick automaton names every vocabulary match as it ends.  For each
position, dynamic programming keeps the best score of a path that ends there and
its number of pieces.  Of paths with equal scores the one whose last piece is
longest stays, as in the unigram model of the tokenizers library; a character that
is no piece scores ten less than the worst piece and counts one piece per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import slices
from rankflow.llm.vocabulary import Vocabulary, runs

KEPT_RUNS = 250_000
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.matches = ahocorasick.Automaton()
        pieces = vocabulary.text_pieces()
        for piece, i in pieces.items():
            self.matches.add_word(piece, (len(piece), vocabulary.scores[i]))
        self.matches.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(vocabulary.scores) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_run(self, run: str) -> int:
        """The number of pieces on the best path through one run."""
        worst = float("-inf")
        best, pieces = [0.0] + [worst] * len(run), [0] * (len(run) + 1)
        done = 0  # positions up to here are settled

        def settle(upto: int) -> None:
            """Let characters that are no piece stand for themselves; their start is the last to be tried."""
            for i in range(done, upto):
                if run[i] not in self.single and best[i] + self.unknown > best[i + 1]:
                    best[i + 1], pieces[i + 1] = best[i] + self.unknown, pieces[i] + len(run[i].encode())

        for last, (length, score) in self.matches.iter(run):  # by end; at each end the longest first
            if last > done:
                settle(last)
                done = last
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], pieces[last + 1] = best[start] + score, pieces[start] + 1
        settle(len(run))
        return pieces[-1]

    def count(self, text: str) -> int:
        parts = runs(text)
        try:
            return sum(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > KEPT_RUNS:
                self.known.clear()
            for run in set(parts).difference(self.known):
                self.known[run] = self.count_run(run)
            return sum(map(self.known.__getitem__, parts))


def token_counts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_tokens`` for every whole text; empty and null texts have none.

    Pieces and scores come from ``model_file``; its merge order is not used.
    """
    vocabulary = Vocabulary.read(model_file)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(vocabulary)
        for batch in slices(batches, "text"):
            counts = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, "id long, n_tokens long")
