"""Removes every passage of a given length that occurs more than once in a corpus.

Suffixes are sorted by radix passes, most significant digit first, and only as deep as
the wanted length.  Two windows of equal bytes agree on every digit, so a pass keeps
those that share all digits so far with another, and the groups left after the last
digit are exactly the repeated windows.  The digits are taken from the bytes in an order
that lets whole runs of neighbouring suffixes share them:

1. the anchor: of all substrings of ``ANCHOR`` bytes in the window, the one with the
   smallest hash.  Neighbouring windows mostly have the same one and form a run;
2. the run: all bytes that its windows cover.  Equal runs repeat window by window.  Of
   runs that share their anchor but are not equal, one of each kind goes on;
3. the longer side: a window has at least half of its other bytes either before or after
   the anchor, and the bytes next to the anchor on that side must agree;
4. the window: all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import row_key, slices, stored, utf8_texts
from rankflow.llm.rolling import Substrings, mixed

ANCHOR = 64
SHORT = np.uint64(0xFFFF)  # 16 bits are enough to sort out runs; all bytes of a window are compared later
PIECE = 1 << 20  # window starts of a long text that are hashed at once
TEXT = "key long, row struct<id:bigint,size:bigint,packed:binary>"
#: A run's first window, number of windows, and how many of them have more bytes before the anchor than after it;
#: hashes of the anchor, of the whole run and of the bytes next to the anchor on either side.
RUNS = "key long, start long, windows int, early int, anchor long, span long, before int, after int"


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    rising = np.minimum.accumulate(blocks, axis=1).ravel()
    falling = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(falling[:count], rising[width - 1 : width - 1 + count])


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """``text number, first byte, bytes`` in groups of about ``PIECE`` bytes; long texts are cut with an overlap."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for first in range(0, max(0, len(text) - length + 1), PIECE):
            part = text[first : first + PIECE + length - 1]
            if group and size + len(part) > PIECE:
                yield group
                group, size = [], 0
            group.append((number, first, part))
            size += len(part)
    if group:
        yield group


def runs_of_windows(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The text number and the columns of ``RUNS`` after the key."""
    anchor = min(ANCHOR, length // 2)
    side = (length - anchor) // 2
    for group in _pieces(texts, length):
        sizes = np.array([len(part) for *_, part in group])
        ends = np.cumsum(sizes)
        hashes = Substrings(np.frombuffer(b"".join(part for *_, part in group), np.uint8))
        at_anchor = hashes.of_length(anchor)
        # Of equal hashes in a window the leftmost counts, wherever the window stands.
        ordered = (at_anchor >> np.uint64(32) << np.uint64(32)) | np.arange(len(at_anchor), dtype=np.uint64)
        place = (_least_in_window(ordered, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.arange(len(place))
        owner = np.repeat(np.arange(len(group)), sizes)[: len(place)]
        inside = starts + length <= ends[owner]
        starts, place, owner = starts[inside], place[inside], owner[inside]
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])
        count = np.diff(np.r_[first, len(starts)])
        start, place, owner = starts[first], place[first], owner[first]
        shape = mixed(((place - start).astype(np.uint64) << np.uint64(32)) | count.astype(np.uint64))
        span = mixed(hashes.between(start, start + count - 1 + length) ^ shape)
        numbers, firsts = (np.array([part[i] for part in group]) for i in (0, 1))
        early = np.clip(place - side - start + 1, 0, count)
        before = np.where(early > 0, hashes.between(np.maximum(place - side, 0), place), np.uint64(0))
        after = np.where(early < count, hashes.between(place + anchor, np.minimum(place + anchor + side, ends[-1])), np.uint64(0))
        yield (
            numbers[owner], start - (ends - sizes)[owner] + firsts[owner], count.astype(np.int32), early.astype(np.int32),
            at_anchor[place].view(np.int64), (span >> np.uint64(16)).view(np.int64), (before & SHORT).astype(np.int32), (after & SHORT).astype(np.int32),
        )


def _runs(texts: DataFrame, length: int) -> DataFrame:
    names = [column.split()[0] for column in RUNS.split(", ")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys = batch.column("key").to_numpy()
            for number, *rest in runs_of_windows(utf8_texts(batch.column("text")), length):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[number], *rest)], names)

    return texts.select("key", "text").mapInArrow(of_batches, RUNS)


def _packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, dealt out by key; both later uses share this one shuffle."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = utf8_texts(batch.column("text"))
            row = pa.StructArray.from_arrays(
                [batch.column("id"), pa.array(map(len, found), pa.int64()), pa.array([zstandard.compress(t, 3) for t in found], pa.binary())], ["id", "size", "packed"]
            )
            yield pa.RecordBatch.from_arrays([batch.column("key"), row], ["key", "row"])

    return texts.mapInArrow(of_batches, TEXT).repartition("key")


def _unpacked(row: dict) -> bytes:
    return zstandard.decompress(row["packed"]) if row["size"] else b""


def _single_windows(packed: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """``key, start, anchor, window`` of every window in ``parts`` of texts; its hash has 96 bits in two columns."""
    names = ["key", "start", "anchor", "window"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, row, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "parts")), strict=True):
                start, windows, anchor = (np.array([p[c] for p in wanted], np.int64) for c in ("start", "windows", "anchor"))
                text = np.frombuffer(_unpacked(row), np.uint8)
                for first in range(0, len(text) - length + 1, PIECE):  # each part is hashed with the piece that it starts in
                    own = np.flatnonzero((start >= first) & (start < first + PIECE))
                    if not len(own):
                        continue
                    count = windows[own]
                    at = np.arange(count.sum()) + np.repeat(start[own] - np.cumsum(count) + count, count)
                    hashes = Substrings(text[first : first + PIECE + 3 * length])
                    found = hashes.between(at - first, at - first + length).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), key)), pa.array(at), pa.array(np.repeat(anchor[own], count).astype(np.int32)), pa.array(found)], names)

    grouped = parts.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("parts"))
    return packed.join(grouped, "key").select("key", "row", "parts").mapInArrow(of_batches, "key long, start long, anchor int, window long")


def _repeated(texts: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """``key, start, windows``: the runs of windows that also start elsewhere."""
    runs = _runs(texts, length)
    groups = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high")).where("n > 1")
    groups = stored(groups.select("anchor", (F.col("low") == F.col("high")).alias("equal")), "shared-anchors")
    shared = stored(runs.join(groups, "anchor"), "shared-runs")  # Spark can split this join at a frequent anchor
    unequal = shared.where("not equal")
    first = F.min(F.struct("key", "start", "windows", "early", "before", "after")).alias("run")
    kinds = stored(unequal.groupBy("anchor", "span").agg(F.count("*").alias("n"), first), "run-kinds")
    alike = unequal.join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"])
    sides = kinds.select("anchor", "run.*").select(
        "anchor", "key", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("before").alias("digit"), "start", F.col("early").alias("windows")),
            F.struct(F.lit(1).alias("side"), F.col("after").alias("digit"), (F.col("start") + F.col("early")).alias("start"), (F.col("windows") - F.col("early")).alias("windows")),
        )).alias("s"),
    ).select("anchor", "key", "s.*").where("windows > 0")
    several = sides.groupBy("anchor", "side", "digit").count().where("count > 1").drop("count")
    windows = _single_windows(packed, sides.join(several, ["anchor", "side", "digit"]), length)
    # Counted in a job of its own, whose shuffles are gone before the windows are dealt out again with their places.
    again = stored(windows.groupBy("anchor", "window").count().where("count > 1").drop("count"), "repeated-windows")
    single = windows.join(again, ["anchor", "window"]).select("key", "start", F.lit(1).alias("windows"))
    whole = shared.where("equal").select("key", "start", "windows").union(alike.select("key", "start", "windows"))
    return whole.union(single)


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, separate stretches removed, and what is left without ``starts`` to ``ends``."""
    depth = np.zeros(len(text) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    gone = np.cumsum(depth[:-1]) > 0
    stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), stretches, np.frombuffer(text, np.uint8)[~gone].tobytes()


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` of every row of ``docs``.

    Every byte goes that is covered by a string of ``length`` bytes (UTF-8) which also starts
    anywhere else, in the same text or another; ``kept`` holds the others and may end within
    a character.  Texts are judged as given, not after removals.  Repeated rows repeat each
    other, so both lose such bytes.  Null texts count as empty; shorter texts stay whole.
    """
    texts = docs.select(row_key(id_column, text_column).alias("key"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    packed = _packed(texts)
    # Equal rows share a key and find the same spans: each is kept once, however many rows there are.
    spans = _repeated(texts, packed, length).groupBy("key").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, spans in zip(batch.column("row").to_pylist(), batch.column("spans"), strict=True):
                text, removed = _unpacked(row), (0, 0, None)
                if spans.is_valid:
                    start, windows = (spans.values.field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))
                    removed = _cut(text, start, start + windows - 1 + length)
                rows.append((row["id"], len(text), *removed[:2], text if removed[2] is None else removed[2]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (*[pa.int64()] * 4, pa.binary()), strict=True)], names)

    joined = packed.join(spans, "key", "left").select("row", "spans")
    return joined.mapInArrow(of_batches, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
