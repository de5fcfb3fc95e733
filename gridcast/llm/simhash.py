"""Near duplicates by SimHash: fingerprints of word shingles, linked at few differing bits.

Fingerprints are searched with a hierarchical index. They are sorted by their rank in the
Gray code, so that neighbours share most bits. A node stands for several neighbours and
holds the bits on which all of them agree, less those that its parent already holds. A
search adds up differences on the way down and leaves out a whole node once there are
too many.

To spread the search over tasks, the 64 bits are cut into more blocks than bits may differ.
Two fingerprints to be linked then agree on some of the blocks, and each choice of that many
blocks is a key under which they meet. So no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, stored, utf8
from gridcast.llm.groups import by_unit, compare_units, stars
from gridcast.operators.components import connected_components
from gridcast.session import run_dir

SEED = 42
FAN_OUT = 8  # children of an index node
SHINGLES = 1 << 16  # hashed at once
PAIRS = 1 << 21  # fingerprint-node pairs searched at once


def fingerprint(text: bytes, words: int = 4) -> int:
    """A bit is set if over half of the shingles' hashes have it; 0 without words.

    Letters A-Z are lower-cased; words are what stands between ASCII white space.
    Shorter texts are one shingle.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined, lengths = b" ".join(parts), [len(p) + 1 for p in parts]
    ends = list(accumulate(lengths))
    starts = [0, *ends]
    ends = ends[words - 1:] or ends[-1:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), SHINGLES):
        hashes = np.array([digest(joined[s:e - 1], SEED) for s, e in
                           zip(starts[at:at + SHINGLES], ends[at:at + SHINGLES], strict=False)],
                          ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes())


def add_fingerprints(docs: DataFrame, words: int = 4, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with column ``name`` (bigint: the 64 bits) in place of ``text``."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t, words) for t in utf8(texts)], np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_columns(docs, f"`{name}` bigint", compute, text, drop=[text])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over several groups of fingerprints, each sorted by Gray rank.

    ``levels`` lead from the leaves up: pattern, own mask, first child, number of children.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        pattern, shared = codes, np.full(len(codes), ~np.uint64(0))
        sizes = np.diff([*starts, len(codes)])
        self.levels = [[codes, shared, np.arange(len(codes)), np.ones(len(codes), int)]]
        while sizes.max() > 1 or len(self.levels) == 1:
            above = -(-sizes // FAN_OUT)
            group = np.repeat(np.arange(len(sizes)), above)
            place = np.arange(len(group)) - np.repeat(np.cumsum(above) - above, above)
            first = np.repeat(np.cumsum(sizes) - sizes, above) + place * FAN_OUT
            children = np.minimum(FAN_OUT, sizes[group] - place * FAN_OUT)
            head = np.repeat(pattern[first], children)
            agree = np.bitwise_and.reduceat(shared & ~(pattern ^ head), first)
            # What the parent holds is taken off its children.
            self.levels[-1][1] = shared & ~np.repeat(agree, children)
            pattern, shared, sizes = pattern[first], agree, above
            self.levels.append([pattern, shared, first, children])

    def search(self, codes: np.ndarray, rows: np.ndarray, roots: np.ndarray,
               most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of all leaves after the row that differ in at most ``most`` bits."""
        node, found = roots, np.zeros(len(rows), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, mask, first, children = self.levels[depth]
            found = found + np.bitwise_count((codes[rows] ^ pattern[node]) & mask[node])
            keep = found <= most
            rows, node, found = rows[keep], node[keep], found[keep]
            if depth:
                n = children[node]
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                rows, found = np.repeat(rows, n), np.repeat(found, n)
                node = np.repeat(first[node], n) + within
        later = node > rows
        return rows[later], node[later]


def near_pairs(codes: np.ndarray, starts: np.ndarray, most: int,
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within the same group that differ in at most ``most`` bits, in batches."""
    index = GrayIndex(codes, starts)
    sizes = np.diff([*starts, len(codes)])
    root = np.repeat(np.arange(len(starts)), sizes)
    reach = np.cumsum(np.repeat(sizes, sizes))  # a bound on the pairs up to each row
    low = 0
    while low < len(codes):
        done = reach[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(reach, done + PAIRS)))
        yield index.search(codes, np.arange(low, high), root[low:high], most)
        low = high


def block_masks(rows: int, most: int) -> list[int]:
    """Bit masks of which any two fingerprints to be linked agree on at least one.

    With more blocks the masks are longer, so fewer fingerprints share a key, but there are
    more of them. The count of blocks grows with the logarithm of ``rows``; the links found
    are the same for any.
    """
    blocks = most + 1
    while 64 * (blocks - most) // blocks < np.log2(max(rows, 2)) - 9 and blocks < most + 5:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(kept) for kept in combinations(parts, blocks - most)]


def link_fingerprints(codes: DataFrame, most: int) -> DataFrame:
    """Links ``a, b`` that join all ``codes`` (``fingerprint``, ``first``) within ``most`` bits.

    Fingerprints must be distinct. Not every pair is returned, but enough to connect all.
    """
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = block_masks(codes.count(), most)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(m))))
                     for i, m in enumerate(masks)])
    units = compare_units(codes.select("first", "fingerprint", F.explode(keys).alias("key")),
                          "key", "first")

    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        code = table["fingerprint"].to_numpy().view(np.uint64)
        ids = table["first"].to_numpy()
        side = table["side"].fill_null(-1).to_numpy()
        unit = np.repeat(np.arange(len(starts)), np.diff([*starts, len(code)]))
        order = np.lexsort((gray_rank(code), unit))
        code, ids, side = code[order], ids[order], side[order]
        out = [np.empty((2, 0), np.int64)]
        for a, b in near_pairs(code, starts, most):
            meant = (side[a] != side[b]) | (side[a] < 0)
            out.append(np.stack(stars(ids, a[meant], b[meant])))
        a, b = np.concatenate(out, axis=1)
        return pa.table({"a": a, "b": b})

    return by_unit(units.select("unit", "side", "first", "fingerprint"), work, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 4, most: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``most`` differing bits
    reach, itself included. Texts without words (null, empty, white space) have fingerprint 0
    and are linked like any other. A row without ``doc_id`` gets the component of its
    fingerprint, null if no other row has that.

    Equal fingerprints are joined into one class before the search, so copies cost nothing.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = stored(add_fingerprints(source, words), f"{folder}/fingerprints")
    classes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                     .where("first is not null"), f"{folder}/classes")
    components = connected_components(link_fingerprints(classes, most))
    reached = classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    reached = stored(reached, f"{folder}/reached")
    return found.join(reached, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, words: int = 4, most: int = 4, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest ``doc_id``.

    Groups are formed by text alone, so different texts with the same id are told apart.
    Rows without an id all stay.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    numbered = docs.select(*columns, F.monotonically_increasing_id().alias("__row"),
                           F.col(f"`{text}`").alias("__text"))
    rows = stored(add_fingerprints(numbered, words, "__text", "__code"), f"{folder}/rows")
    with_id = F.col(f"`{doc_id}`").isNotNull()
    classes = stored(rows.where(with_id).groupBy(F.col("__code").alias("fingerprint"))
                     .agg(F.min(F.struct(F.col(f"`{doc_id}`").alias("id"), "__row")).alias("best")),
                     f"{folder}/classes")
    links = link_fingerprints(classes.select("fingerprint", F.col("fingerprint").alias("first")), most)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    kept = (classes.join(groups, "fingerprint", "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("best").alias("best"))
            .select("best.__row"))
    return (rows.where(with_id).join(kept, "__row", "left_semi").select(*columns)
            .union(rows.where(~with_id).select(*columns)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
