"""Stretches of text that repeat one sequence of words over and over.

Short periods are found by comparing each word with the one a fixed lag before
it.  Longer ones are found at several scales: at each, every stretch of ``span``
words gets a hash, and only hashes that are the least of a window are looked at.
Within a repeating stretch these minimizers repeat at the distance of its period,
so two equal ones that far apart give a place and a period to extend from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.llm.words import mix, text_blocks

#: Periods up to this are found by direct comparison at each lag.
SHORT_PERIOD = 8
RUNS = "array<struct<start:long,length:long,period:long>>"


def _slide(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The least or greatest value of every window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _agree(words: np.ndarray, a: int, b: int) -> int:
    """How many words are equal from ``a`` and from ``b`` on."""
    done, size = 0, 64
    while (size := min(size, len(words) - max(a, b) - done)) > 0:
        differ = np.flatnonzero(words[a + done: a + done + size] != words[b + done: b + done + size])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, size * 2
    return done


def _short_period_runs(words: np.ndarray, repeats: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of all stretches with a period up to ``SHORT_PERIOD``."""
    for lag in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        breaks = np.concatenate([[-1], np.flatnonzero(words[:-lag] != words[lag:]), [len(words) - lag]])
        ends = breaks[1:] + lag
        long = np.flatnonzero(ends - breaks[:-1] - 1 >= max(min_words, repeats * lag))
        yield from ((start + 1, end, lag) for start, end in zip(breaks[long].tolist(), ends[long].tolist()))


def _minimizer_pairs(words: np.ndarray, lengths: np.ndarray, repeats: int) -> Iterator[tuple[int, int]]:
    """Lags with the places where they may be a period, lags in ascending order
    from one scale to the next.

    A scale with hashes of ``span`` words finds periods over half of ``span``.  A
    stretch of four such periods holds a window of half of ``span`` hashes and its
    repetition one period later.  Hashes of at least one period's words are never
    equal at a smaller distance, so the next equal one is a period away.
    """
    span, names, at = 1, mix(words.astype(np.uint64)), np.arange(len(words))
    longest = np.repeat(lengths // repeats, lengths + 1)
    while True:
        span, half = 2 * span, span
        kept = longest > half
        names, at, longest = names[kept], at[kept], longest[kept]
        if len(names) < 2 * span:
            return
        names = mix(names[:-half] * np.uint64(0x9E3779B97F4A7C15) + names[half:])
        at, longest = at[:len(names)], longest[:len(names)]
        if half < SHORT_PERIOD:
            continue
        least = np.pad(_slide(names, half, np.minimum), half - 1)
        chosen = np.flatnonzero(_slide(least, half, np.maximum) == names)
        chosen = chosen[np.argsort(names[chosen], kind="stable")]
        lag = np.diff(chosen)
        pairs = np.flatnonzero((names[chosen[1:]] == names[chosen[:-1]]) & (lag > half) & (lag <= span))
        pairs = pairs[np.lexsort((chosen[pairs], lag[pairs]))]
        yield from zip(lag[pairs].tolist(), at[chosen[pairs]].tolist())


def find_runs(words: np.ndarray, lengths: np.ndarray, repeats: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every repeating stretch, in order.

    ``words`` has a number per word, equal for equal words, text after text; each
    text is followed by a number that occurs nowhere else.  ``lengths`` are the
    texts' numbers of words.
    """
    found: dict[tuple[int, int], int] = {}
    for start, end, lag in _short_period_runs(words, repeats, min_words):
        found.setdefault((start, end), lag)
    back, last_lag, last_end = words[::-1], 0, 0
    for lag, at in _minimizer_pairs(words, lengths, repeats):
        if lag == last_lag and at < last_end:
            continue
        start = at - _agree(back, len(words) - at, len(words) - at - lag)
        end = at + lag + _agree(words, at, at + lag)
        last_lag, last_end = lag, end - lag
        if end - start >= max(min_words, repeats * lag):
            # A stretch also has the multiples of its period, which come later.
            found.setdefault((start, end), lag)
    return sorted((start, end, period) for (start, end), period in found.items())


def _collapsed(words: list[bytes], runs: list[dict[str, int]]) -> str:
    """The words without those that only repeat an earlier period."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            edges[run["start"] + run["period"]] += 1
            edges[run["start"] + run["length"]] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every stretch of words that repeats one period at least ``repeats`` times.

    Words are runs of characters other than the six ASCII white-space ones, in
    their own case.  A run has at least ``min_words`` words and its smallest period,
    and cannot be extended by a neighbouring word; its last repetition may be cut
    short.  Runs may overlap.  ``repeats`` is at least 4, which the search relies on.

    Returns one row per input row: ``doc_id``, ``runs`` (first word from 0, length
    and period in words, by start, then period) and ``collapsed``: the words joined by
    blanks, with only the first period of each run.  NULL and empty texts have no
    runs and collapse to an empty text; other columns play no part.
    """
    if repeats < 4:
        raise ValueError("repeats must be at least 4")
    types = [pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])), pa.string()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                texts = [data[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:])]
                lengths = np.array([len(words) for words in texts])
                numbers: dict[bytes, int] = {}
                numbered: list[int] = []
                for k, words in enumerate(texts, 1):
                    numbered += [numbers.setdefault(word, len(numbers)) for word in words]
                    numbered.append(-k)
                firsts = np.cumsum(lengths + 1) - lengths - 1
                runs: list[list[dict[str, int]]] = [[] for _ in texts]
                for start, end, period in find_runs(np.array(numbered), lengths, repeats, min_words):
                    text = int(np.searchsorted(firsts, start, "right")) - 1
                    runs[text].append({"start": start - int(firsts[text]), "length": end - start, "period": period})
                for own in runs:
                    own.sort(key=lambda run: (run["start"], run["period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(runs, types[0]),
                     pa.array(map(_collapsed, texts, runs), types[1])], ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(search, f"doc_id {dict(docs.dtypes)[id_col]}, runs {RUNS}, collapsed string"))
