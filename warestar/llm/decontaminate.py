"""Benchmark passages in training texts, found by a shared set of word windows.

Test items are cut into windows of a few consecutive words.  Their hashes go to
every task as one set, training texts are scanned window by window, and each hit
is verified on the words themselves.  The matching passages can then be cut out,
or the documents dropped.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
``A``-``Z`` are lower-cased.  What stands between words does not count.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.stored import Workspace
from warestar.llm.worker import once_per_worker
from warestar.llm.words import LOWER, run_hashes, span_hashes, text_blocks, word_spans

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IN_WORD = np.array([b >= 128 or chr(b) in string.digits + string.ascii_lowercase for b in range(256)])
#: Lower-cased bytes of words; every other byte becomes a blank.
WORDS_ONLY = np.where(_IN_WORD[LOWER], LOWER, 32).astype(np.uint8)

SPANS = "array<struct<first_word:long,end_word:long,start:long,end:long>>"


def item_windows(items: DataFrame, width: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct pairs of ``item`` (its id as text) and ``window``, the words joined by
    blanks.  An item with fewer than ``width`` words is one window; one without
    words, or without an id, has none."""
    lowered = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    words = items.select(F.col(item_col).cast("string").alias("item"),
                         F.filter(F.split(lowered, BETWEEN_WORDS), lambda w: w != "").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width, F.lit(0)) + 1)
    return (words.where(F.col("item").isNotNull() & (F.size("words") > 0))
            .select("item", F.explode(F.transform(starts, lambda k: F.array_join(F.slice("words", k, width), " "))).alias("window"))
            .distinct())


@dataclass
class WindowSet:
    """Windows in the order of their hashes, by their number of words."""

    words: int
    hashes: np.ndarray
    #: Whether any hash starts with these 20 bits: passes over nearly all other windows.
    starts: np.ndarray
    windows: pa.Array
    items: pa.Array

    def find(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Places in ``hashes`` that may match, each with its range of windows."""
        at = np.flatnonzero(self.starts[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        met = high > low
        return zip(at[met].tolist(), low[met].tolist(), high[met].tolist())


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    starts = np.arange(max(len(words) - width + 1, 0))
    return run_hashes(words, starts, starts + width)[0]


def window_sets(listed: pa.Table) -> list[WindowSet]:
    """Hashed sets of a table of ``item`` and ``window``."""
    windows, items = (listed[name].combine_chunks() for name in ("window", "item"))
    hashes, sizes = np.zeros(len(windows), np.uint64), np.zeros(len(windows), np.int64)
    for row, data, bounds in text_blocks(windows):
        starts, ends = word_spans(data, bounds)
        first = np.searchsorted(starts, bounds)
        here = slice(row, row + len(bounds) - 1)
        hashes[here] = run_hashes(span_hashes(data, starts, ends), first[:-1], first[1:])[0]
        sizes[here] = np.diff(first)
    found = []
    for size in np.unique(sizes).tolist():
        order = np.flatnonzero(sizes == size)
        order = order[np.argsort(hashes[order], kind="stable")]
        starts = np.zeros(1 << 20, bool)
        starts[hashes[order] >> np.uint64(44)] = True
        found.append(WindowSet(size, hashes[order], starts, windows.take(pa.array(order)), items.take(pa.array(order))))
    return found


def _char_position(data: np.ndarray, start: int, at: int) -> int:
    """Characters between two bytes of a text."""
    return int(np.count_nonzero((data[start:at] & 0xC0) != 0x80))


def _scan_block(sets: list[WindowSet], data: np.ndarray, bounds: np.ndarray,
                earlier: list[tuple[list, list]]) -> Iterator[tuple[int, list, list]]:
    """Number of words, spans and items of each text, with those found before."""
    clean = WORDS_ONLY[data]
    starts, ends = word_spans(clean, bounds)
    words, first = span_hashes(clean, starts, ends), np.searchsorted(starts, bounds)
    hit, items = np.zeros(len(words) + 1, bool), [set(known) for _, known in earlier]
    for row, (spans, _) in enumerate(earlier):
        for span in spans:
            hit[first[row] + span["first_word"]: first[row] + span["end_word"]] = True
    for listed in sets:
        for at, low, high in listed.find(_window_hashes(words, listed.words)):
            row, end = int(np.searchsorted(first, at, "right")) - 1, at + listed.words
            if end > first[row + 1]:
                continue
            passage = b" ".join(clean[s:e].tobytes() for s, e in zip(starts[at:end], ends[at:end])).decode()
            for entry in range(low, high):
                if listed.windows[entry].as_py() == passage:
                    hit[at:end] = True
                    items[row].add(listed.items[entry].as_py())
    for row, named in enumerate(items):
        begin, end = int(first[row]), int(first[row + 1])
        spans = []
        if named:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[begin:end], [False]]).astype(np.int8)))
            spans = [{"first_word": a, "end_word": b,
                      "start": _char_position(data, bounds[row], starts[begin + a]),
                      "end": _char_position(data, bounds[row], ends[begin + b - 1])} for a, b in edges.reshape(-1, 2).tolist()]
        yield end - begin, spans, sorted(named)


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, width: int = 10, keep_text: bool = False,
                       max_windows: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where the texts of ``docs`` hold ``width`` consecutive words of a test item.

    Returns one row per input row: ``doc_id``, ``n_words``, ``spans`` (the hit
    words as word numbers from ``first_word`` to before ``end_word``, and as
    characters from ``start`` to before ``end``), ``items`` (ids of the items
    found, as sorted text) and, with ``keep_text``, ``text``.  NULL and empty texts
    have no words and hit nothing.  Repeated rows and items with one id count like
    any others; other columns play no part.

    At most ``max_windows`` windows go to the tasks at once.  A larger set of items
    is worked through in parts, each a scan that adds to what the last one found.
    """
    work = Workspace(spark, "contamination")
    windows = work.store(item_windows(items, width, item_col, item_text_col))
    parts = max(1, -(-windows.count() // max_windows))
    id_type = dict(docs.dtypes)[id_col]
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        listed = windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(parts)) == part)
        last = part == parts - 1
        with_text = keep_text or not last
        found = found.mapInArrow(_scanner(spark, listed.toArrow(), with_text),
                                 f"doc_id {id_type}, n_words long, spans {SPANS}, items array<string>" + ", text string" * with_text)
        found = found if last else work.store(found)
    return found


def _scanner(spark: SparkSession, listed: pa.Table, with_text: bool):
    """The function that scans batches of texts for the listed windows."""
    shared, key = spark.sparkContext.broadcast(listed), ("windows", uuid.uuid4().hex)
    types = {"n_words": pa.int64(), "items": pa.list_(pa.string()), "spans": pa.list_(pa.struct(
        [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]))}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = once_per_worker(key, lambda: window_sets(shared.value))
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                part = batch.slice(row, len(bounds) - 1)
                earlier = list(zip(part.column("spans").to_pylist(), part.column("items").to_pylist()))
                n_words, spans, items = zip(*_scan_block(sets, data, bounds, earlier))
                columns = [part.column("doc_id"), pa.array(n_words, types["n_words"]), pa.array(spans, types["spans"]),
                           pa.array(items, types["items"])] + [part.column("text")] * with_text
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "spans", "items"] + ["text"] * with_text)
    return scan


def hit_words(spans: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end_word"] - s["first_word"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text with its spans cut out."""
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    return F.array_join(F.zip_with(ends, starts, lambda end, start: F.substring(text, end.cast("int") + 1, (start - end).cast("int"))), "")


def decontaminated(found: DataFrame, drop_from: float = 0.5) -> DataFrame:
    """``doc_id`` and ``text`` of documents without their benchmark passages.

    ``found`` comes from ``find_contamination`` with ``keep_text``.  Documents of
    whose words at least the share ``drop_from`` is hit are dropped whole.
    """
    share = hit_words(F.col("spans")) / F.greatest("n_words", F.lit(1))
    return (found.where((F.size("spans") == 0) | (share < drop_from))
            .select("doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(without_spans(F.col("text"), F.col("spans"))).alias("text")))
