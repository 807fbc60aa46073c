"""SimHash near-duplicate groups through a Gray-ordered hierarchical index.

Documents get a 64-bit fingerprint of their word shingles.  Fingerprints that
differ in few bits agree on some choice of whole bit blocks, so each distinct
fingerprint is dealt out under its masked bit patterns: these shared patterns are
the upper nodes of the index.  Below each of them the fingerprints are sorted by
Gray rank, which puts codes with few changed bits side by side, and grouped into
a tree whose nodes hold the bits that all their members share.  A pair of nodes
is dropped with all its members as soon as their shared bits differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.components import connected_components
from rankflow.llm.corpus import free_name, row_key, slices, stored, utf8_texts

SEED = 42
LEAF = 32  # fingerprints in a leaf of the index
FAN_OUT = 8  # children of an inner node
PAIRS_AT_ONCE = 1 << 12


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in over half the hashes of the word shingles, repeats included."""
    words = text.lower().split()  # on bytes, both know ASCII letters and white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), np.uint64, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, key, fingerprint`` (as a signed 64-bit number) of every row of ``docs``; null texts count as empty.

    Rows with equal id and text share the ``key`` (see ``row_key``).
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(text, shingle_words) for text in utf8_texts(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(prints.view(np.int64))], ["id", "key", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, "id long, key long, fingerprint long")


def block_masks(most_bits: int) -> list[int]:
    """Masks of which at least one hides all differences of any two codes within ``most_bits``.

    The 64 bits are cut into ``most_bits + 3`` blocks; each mask keeps three of them.
    """
    edges = np.linspace(0, 64, most_bits + 4).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(kept) for kept in combinations(blocks, 3)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class _Groups:
    """Union-find over row numbers, updated by whole arrays of links."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _index_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From leaves to root: the bits set in all members of each node, and those set in any."""
    starts = np.arange(0, len(codes), LEAF)
    levels = [(np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts))]
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        starts = np.arange(0, len(every), FAN_OUT)
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)))
    return levels


def _search_tree(codes: np.ndarray, first: int, most_bits: int, groups: _Groups) -> None:
    """Link all pairs within ``most_bits`` among Gray-ordered ``codes``, whose rows start at ``first``."""
    levels = _index_levels(codes)
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    offsets = np.arange(LEAF)
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > PAIRS_AT_ONCE:
            waiting += [(level, left[PAIRS_AT_ONCE:], right[PAIRS_AT_ONCE:])]
            left, right = left[:PAIRS_AT_ONCE], right[:PAIRS_AT_ONCE]
        every, some = levels[level]
        differ = (every[left] & ~some[right]) | (every[right] & ~some[left])
        near = np.bitwise_count(differ) <= most_bits
        left, right = left[near], right[near]
        if level:
            grid = np.arange(FAN_OUT)
            a = (left[:, None, None] * FAN_OUT + grid[None, :, None] + 0 * grid[None, None, :]).ravel()
            b = (right[:, None, None] * FAN_OUT + 0 * grid[None, :, None] + grid[None, None, :]).ravel()
            below = len(levels[level - 1][0])
            real = (a <= b) & (b < below)
            waiting.append((level - 1, a[real], b[real]))
            continue
        for a, b in zip(left * LEAF, right * LEAF, strict=True):
            own, other = groups.root[first + a : first + min(a + LEAF, len(codes))], groups.root[first + b : first + min(b + LEAF, len(codes))]
            if own[0] == other[0] and (own == own[0]).all() and (other == other[0]).all():
                continue  # already one group
            x, y = np.nonzero(np.bitwise_count(codes[a : a + LEAF, None] ^ codes[None, b : b + LEAF]) <= most_bits)
            groups.link(first + a + offsets[x], first + b + offsets[y])


def _bucket_links(keys: np.ndarray, codes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links between codes of equal key that differ in at most ``most_bits``."""
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes = keys[order], codes[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    groups = _Groups(len(keys))
    small = np.repeat(sizes <= LEAF, sizes)
    for step in range(1, int(min(LEAF, sizes.max(initial=1)))):
        left = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(left):
            break
        near = np.bitwise_count(codes[left] ^ codes[left + step]) <= most_bits
        groups.link(left[near], left[near] + step)
    for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF], strict=True):
        _search_tree(codes[start : start + size], int(start), most_bits, groups)
    linked = np.flatnonzero(groups.root != np.arange(len(keys)))
    return codes[linked], codes[groups.root[linked]]


def near_links(codes: DataFrame, most_bits: int = 3) -> DataFrame:
    """``a, b``: links that connect all distinct ``fingerprint`` values that differ in at most ``most_bits``.

    Each masked pattern yields a spanning set of its links, never all pairs of a group.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("no"), F.lit(m - (1 << 64) if m >> 63 else m).alias("mask")) for i, m in enumerate(block_masks(most_bits))])
    dealt = codes.select("fingerprint", F.explode(masks).alias("m")).select(
        F.xxhash64("m.no", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("pattern"), "fingerprint"
    )

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [batch for batch in batches if batch.num_rows]:
            rows = pa.Table.from_batches(parts)
            links = _bucket_links(rows.column("pattern").to_numpy(), rows.column("fingerprint").to_numpy().view(np.uint64), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in links], ["a", "b"])

    return dealt.repartition("pattern").mapInArrow(of_partition, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """``id, key, fingerprint, group, component_id`` for every row of ``docs``.

    Two fingerprints are linked if they differ in at most ``most_bits`` bits.  ``group``
    names all that links reach, and ``component_id`` is the smallest id among them, the row's
    own included (null if none has an id).  Texts without words (empty or null) have
    fingerprint zero and are linked like any other.  Repeated rows are all returned.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    codes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = connected_components(near_links(codes.select("fingerprint"), most_bits))
    groups = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("group"))
    names = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = stored(groups.select("fingerprint", "group").join(names, "group"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("id", "key", "fingerprint", "group", "component_id")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: of each group the smallest id stays.

    Of rows with the same id and text one stays; a row without id stays only if no other of its group has one.
    """
    groups = stored(near_duplicate_groups(docs, id_column, text_column, shingle_words, most_bits), "groups")
    keys = groups.groupBy("group", "id", "key").agg(F.count("*").alias("rows"))
    chosen = stored(keys.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key", "rows")).alias("c")).select("c.key", "c.rows"), "chosen")
    gone = keys.select("key").join(chosen.where("rows = 1"), "key", "left_anti").distinct()
    repeated = chosen.where("rows > 1").select("key")
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    single = keyed.join(gone.withColumnRenamed("key", key), key, "left_anti")
    once = keyed.join(repeated.withColumnRenamed("key", key), key, "left_semi").dropDuplicates([key])
    return single.union(once).select(docs.columns)
