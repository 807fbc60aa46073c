"""Finds benchmark items inside documents, whole or nearly whole.

An item counts as contained if at least a given share of its distinct word
shingles occur in the document.  A document may then miss only so many shingles
of the item, so of the item's smallest hashes (its MinHash sketch), taken one
more than that number, at least one must occur.  Items are partitioned by size,
and each partition has its own sketch length.  The sketch finds every candidate;
comparing the shingles themselves decides.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import slices
from rankflow.llm.rolling import Substrings, mixed

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_BYTES = np.array([bool(WORD.fullmatch(bytes([b]))) for b in range(256)])
BLOCK_BYTES = 16 << 20
SCHEMA = "id long, item_id long, item_shingles long, shared_shingles long, containment double"


def shingles(lower_text: bytes, words: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``words`` words; a shorter text is one run."""
    found = WORD.findall(lower_text)
    return set(zip(*(found[i:] for i in range(min(words, len(found)))), strict=False))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and the text it stands in."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = np.r_[False, WORD_BYTES[data]]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Substrings(data).between(edges[::2], edges[1::2]), np.searchsorted(ends, edges[::2], "right")


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash for each run of ``words`` word hashes."""
    count = max(0, len(hashes) - words + 1)
    total = np.zeros(count, np.uint64)
    for i in range(words):
        total = total * np.uint64(0x100000001B3) + hashes[i : i + count]
    return mixed(total)


class ItemIndex:
    """The sketches and shingles of one block of items."""

    def __init__(self, items: list[tuple[int | None, str | None]], words: int, share: float) -> None:
        self.words, self.share, self.items = words, share, []
        sketches: dict[int, list[tuple[int, int]]] = defaultdict(list)
        lower_texts = _lower(pa.array([text for _, text in items], pa.string()))  # as the documents are lowered
        for (item_id, _), text in zip(items, lower_texts, strict=True):
            own = shingles(text, words)
            if not own:
                continue
            length = len(next(iter(own)))
            word_hashes = _word_hashes([b" ".join(WORD.findall(text))])[0]
            hashes = np.unique(_runs(word_hashes, length))
            largest = (1 << len(own).bit_length()) - 1  # of this partition by size
            may_miss = largest - math.ceil(share * largest - 1e-9)
            sketches[length] += [(int(h), len(self.items)) for h in hashes[: may_miss + 1]]
            self.items.append((item_id, own))
        self.sketches = {}
        for length, pairs in sketches.items():
            pairs.sort()
            hashes = np.array([h for h, _ in pairs], np.uint64)
            table = np.zeros(1 << 20, bool)
            table[hashes & np.uint64(len(table) - 1)] = True
            self.sketches[length] = (hashes, np.array([i for _, i in pairs]), table)

    def found_in(self, texts: list[bytes]) -> Iterator[tuple[int, int | None, int, int]]:
        """``text number, item id, shingles of the item, shingles shared`` for each contained item."""
        hashes, owner = _word_hashes(texts)
        candidates = set()
        for length, (sketch, items, table) in self.sketches.items():
            runs = _runs(hashes, length)
            place = np.flatnonzero(table[runs & np.uint64(len(table) - 1)] & (owner[: len(runs)] == owner[length - 1 :]))
            first, last = np.searchsorted(sketch, runs[place]), np.searchsorted(sketch, runs[place], "right")
            for at, a, b in zip(place[last > first], first[last > first], last[last > first], strict=True):
                candidates.update((int(owner[at]), int(i)) for i in items[a:b])
        there: tuple[int, int, set] = (-1, 0, set())
        for text, i in sorted(candidates, key=lambda c: (c[0], len(next(iter(self.items[c[1]][1]))))):
            item_id, own = self.items[i]
            length = len(next(iter(own)))
            if there[:2] != (text, length):
                words = WORD.findall(texts[text])
                there = (text, length, set(zip(*(words[k:] for k in range(length)), strict=False)))
            shared = len(own & there[2])
            if shared >= self.share * len(own) - 1e-9:
                yield text, item_id, len(own), shared


def _lower(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in pc.utf8_lower(column).cast(pa.binary()).to_pylist()]


def _indexes(items: DataFrame, id_column: str, text_column: str, words: int, share: float) -> Iterator[ItemIndex]:
    """One index for each block of items; a block has about ``BLOCK_BYTES`` of text."""
    items = items.select(F.col(id_column).cast("long"), F.col(text_column))
    total = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(text_column), F.lit(blocks)) == block).collect()
        yield ItemIndex([(r[0], r[1]) for r in rows], words, share)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = 5,
    share: float = 0.8,
) -> DataFrame:
    """``id, item_id, item_shingles, shared_shingles, containment`` for each item that a document contains.

    Words are runs of letters and digits in lower case.  Every document is read
    whole, once for each block of items.  An item shorter than a shingle must
    occur as a whole; items and documents without words match nothing.  Repeated
    documents or items each give their rows.
    """

    def pairs(index: ItemIndex):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 1 << 19):
                rows = [(text, item, size, shared, shared / size) for text, item, size, shared in index.found_in(_lower(batch.column("text")))]
                if rows:
                    number, *rest = zip(*rows, strict=True)
                    ids = batch.column("id").take(pa.array(number))
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, rest, kinds)], ["id", "item_id", "item_shingles", "shared_shingles", "containment"])

        return of_batches

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = [texts.mapInArrow(pairs(index), SCHEMA) for index in _indexes(items, item_id_column, item_text_column, shingle_words, share)]
    return reduce(DataFrame.union, found)


def without_items(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = 5,
    share: float = 0.8,
) -> DataFrame:
    """The rows of ``docs``, all columns, that contain none of the items (see ``contained_items``)."""

    def clean(index: ItemIndex):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_column, 1 << 19):
                keep = np.ones(batch.num_rows, bool)
                keep[[text for text, *_ in index.found_in(_lower(batch.column(text_column)))]] = False
                yield batch.filter(pa.array(keep))

        return of_batches

    for index in _indexes(items, item_id_column, item_text_column, shingle_words, share):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
