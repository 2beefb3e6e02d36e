"""Find and remove benchmark passages in training documents.

The benchmark's items are cut into windows of consecutive normalised words.  The
windows form a hash set that every worker holds; each document's own windows are
looked up in it.  The set keeps the windows' text, not digests, so every hit is a
verified one.  Documents are scanned where they lie, without a shuffle.

The hash set is bounded: a benchmark of more than ``PASS_BYTES`` of text is split
by item, and the documents are scanned once per part, each pass adding to what the
earlier ones found and wrote.  No worker ever holds more than one part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import materialise

WINDOW_WORDS = 10
PASS_BYTES = 8_000_000
# ASCII letters in lower case and digits stay, other ASCII characters part words, all else stays.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
         "words:array<struct<first:int,last:int>>,spans:array<struct<start:int,end:int>>>")


def benchmark_windows(items: list[tuple[str | None, str | None]], size: int) -> dict[int, dict[bytes, set[str]]]:
    """Items by window, by the window's number of words; shorter items are one window, wordless ones none."""
    out: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = (text or "").encode().translate(FOLD).split()
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            out[n][b" ".join(words[i:i + n])].update([] if item is None else [item])
    return {n: dict(windows) for n, windows in out.items()}


def _hits(text: bytes, windows: dict[int, dict[bytes, set[str]]]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """A text's number of words, its hit windows as (first, last) word, and their items."""
    words = text.translate(FOLD).split()
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    found: list[tuple[int, int]] = []
    items: set[str] = set()
    for n, known in windows.items():
        if len(words) >= n:
            bounds = zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())
            for i in [i for i, (a, b) in enumerate(bounds) if joined[a:b] in known]:
                found.append((i, i + n - 1))
                items |= known[joined[starts[i]:ends[i + n - 1]]]
    return len(words), found, items


def _merged(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words covered by (first, last) pairs; adjoining runs become one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(pairs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, text: str = "text",
                   item: str = "item_id", item_text: str = "text", into: str = "found") -> DataFrame:
    """Add the struct ``into`` that tells which parts of each text stand in the benchmark.

    Fields: n_words; n_hit, the words inside any occurrence of a benchmark window;
    items, the sorted ids (as text) of the items whose windows occur; words, the hit
    runs by word number; spans, the same runs by character, end excluded.

    Rows and other columns stay as they are.  A null text has no words.  A null item
    id still marks words but is not listed; items without words match nothing; an
    empty benchmark finds nothing.
    """
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text"))
    n_bytes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-int(n_bytes) // PASS_BYTES))
    docs = docs.withColumn(into, F.lit(None).cast(FOUND))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows([(r.id, r.text) for r in rows], size))
        docs = (materialise(docs, "scanned") if part else docs).withColumn(into, _scan(windows)(F.col(text), F.col(into)))
    return docs


def _scan(windows):
    """The function that adds to ``before`` what a text shares with ``windows``."""

    @F.arrow_udf(FOUND)
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = None
        for texts, before in columns:
            kind = kind or before.type
            out = []
            for t, known in zip(texts, before):
                known = known.as_py() if known.is_valid else None
                value = t.as_py() or ""
                n, pairs, items = _hits(value.encode(), windows.value)
                if known:
                    pairs += [(x["first"], x["last"]) for x in known["words"]]
                    items |= set(known["items"])
                runs = _merged(pairs)
                at = [m.span() for m in WORD.finditer(value)] if runs else []
                out.append({"n_words": n, "n_hit": sum(b - a + 1 for a, b in runs), "items": sorted(items),
                            "words": [{"first": a, "last": b} for a, b in runs],
                            "spans": [{"start": at[a][0], "end": at[b][1]} for a, b in runs]})
            yield pa.array(out, kind)

    # Marked so that a filter on the result does not make Spark scan every text twice.
    return scan.asNondeterministic()


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the given runs of characters (sorted, apart); null spans remove nothing."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda x: F.substring(text, x["a"] + 1, x["b"] - x["a"]))
    return F.when(F.coalesce(F.size(spans), F.lit(0)) <= 0, text).otherwise(F.array_join(kept, ""))
