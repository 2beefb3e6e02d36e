"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles.  Documents whose
fingerprints differ in few bits are linked, and linked documents form a group.

Equal fingerprints count once, so groups of copies cost as much as one document.
To find all links without comparing everything, the 64 bits are cut into blocks:
with two blocks more than the bits that may differ, any two linked fingerprints
agree in at least two whole blocks.  For each pair of blocks, fingerprints that
agree there are compared.  Their Hamming distances to fixed reference fingerprints
come first: two fingerprints are at least as far apart as any two such distances
differ, so most pairs are discarded from these tables; the rest are verified bit by
bit.  Within a crowd of near copies, members leave as soon as they are linked to
one, so links grow with the members and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.llm.components import connected_components
from postlens.operators.ranking import materialise

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
GROUP_PARTS = 64  # parts that a group's members are dealt into when they get its name
PIVOTS = np.random.default_rng(HASH_SEED).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint_of(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit integer.

    Words lie between ASCII white space, in lower case (A-Z only).  A bit is set if
    it is set in over half of the shingles' hashes, repeats included.  A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - size + 1)
    bounds = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in bounds), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):  # one byte a bit: keeps very long texts in bounds
        part = hashes[at:at + 65_536].astype("<u8").view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, text: str = "text",
                     into: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as a BIGINT; a null text has fingerprint zero.

    Rows, repeated ones too, and other columns stay; an existing column named ``into`` is
    replaced.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array((fingerprint_of(t.as_py() or b"", size) for t in batch), pa.int64())

    return docs.withColumn(into, fingerprints(F.col(text).cast("binary")))


def block_masks(max_bits: int) -> list[int]:
    """For each pair of blocks, the bits of the two blocks (signed 64-bit masks)."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [(m ^ (1 << 63)) - (1 << 63) for m in (a | b for a, b in combinations(blocks, 2))]


def _distances(prints: np.ndarray) -> np.ndarray:
    """Pivot distance table: a row of Hamming distances to the references for each fingerprint."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)


def _near(table: np.ndarray, prints: np.ndarray, i, j, max_bits: int) -> np.ndarray:
    """Which pairs (i, j) are linked: by the tables' largest difference, then by their bits."""
    near = np.abs(table[i] - table[j]).max(-1) <= max_bits
    near[near] = np.bitwise_count((prints[i] ^ prints[j])[near]) <= max_bits
    return near


def _tree_links(table: np.ndarray, prints: np.ndarray, first: int, last: int, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is linked within rows first..last-1, one for each row at most."""
    left = np.arange(first, last)
    while len(left):
        reached, left = [left[0]], left[1:]
        root = reached[0]
        while reached and len(left):
            near = _near(table, prints, reached.pop(), left, max_bits)
            yield from ((root, x) for x in left[near].tolist())
            reached += left[near].tolist()
            left = left[~near]


def _bucket_links(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys, as row numbers."""
    edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    sizes = np.diff(edges)
    table = _distances(prints)
    pairs = edges[:-1][sizes == 2]
    pairs = pairs[_near(table, prints, pairs, pairs + 1, max_bits)]
    more = [x for e, n in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist())
            for x in _tree_links(table, prints, e, e + n, max_bits)]
    more = np.array(more, np.int64).reshape(-1, 2)
    return np.concatenate((pairs, more[:, 0])), np.concatenate((pairs + 1, more[:, 1]))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, column: str = "fingerprint") -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart, directly or by others.

    ``prints`` holds distinct, non-null BIGINT fingerprints.  The links connect
    exactly what all pairs within ``max_bits`` connect.
    """
    keys = F.array(*(F.struct(F.lit(i).alias("block"), F.col(column).bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(block_masks(max_bits))))
    dealt = (prints.select(F.explode(keys).alias("k"), F.col(column).alias("print"))
             .select(F.xxhash64("k.block", "k.bits").alias("key"), "print")
             .repartition("key").sortWithinPartitions("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(key, seen):
            a, b = _bucket_links(key, seen, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(seen[a].view(np.int64)), pa.array(seen[b].view(np.int64))], ["a", "b"])

        for batch in batches:
            key = np.concatenate((key, batch.column(0).to_numpy()))
            seen = np.concatenate((seen, batch.column(1).to_numpy().view(np.uint64)))
            open_from = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last run may go on
            if open_from:
                yield linked(key[:open_from], seen[:open_from])
                key, seen = key[open_from:], seen[open_from:]
        if len(key):
            yield linked(key, seen)

    return dealt.mapInArrow(link, "a bigint, b bigint").distinct()


def near_duplicates(rows: DataFrame, id_column: str = "doc_id", max_bits: int = MAX_BITS,
                    fingerprint: str = "fingerprint", into: str = "component_id") -> DataFrame:
    """Add ``into``: the smallest id among the documents that a document is linked to, itself included.

    ``rows`` has fingerprints from ``add_fingerprints`` and is read twice, so pass
    a written table.  Repeated rows are kept and share a group.  Null ids belong to
    groups but name none: a group without any id has null.  Other columns stay; an
    existing column named ``into`` is replaced.
    """
    lowest = rows.groupBy(F.col(fingerprint).alias("print")).agg(F.min(id_column).alias("low"))
    lowest = materialise(lowest, "fingerprints")
    groups = connected_components(link_fingerprints(lowest, max_bits, "print"))
    grouped = lowest.join(groups, F.col("print") == F.col("node"), "left").withColumn("group", F.coalesce("component", "print"))
    # A name goes to the parts that its group has, so that no task gets a large group whole.
    grouped = grouped.withColumn("part", F.pmod(F.xxhash64("print"), F.lit(GROUP_PARTS)))
    names = grouped.groupBy("group").agg(F.min("low").alias(into), F.collect_set("part").alias("parts"))
    named = grouped.join(names.select("group", into, F.explode("parts").alias("part")), ["group", "part"]).select("print", into)
    rows = rows.drop(into)
    key = "_" * (1 + max(map(len, rows.columns))) + "print"  # no column of the rows is that long
    return rows.join(named.withColumnRenamed("print", key), F.col(fingerprint) == F.col(key), "left").drop(key)
