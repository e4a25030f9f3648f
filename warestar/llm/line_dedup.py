"""Remove passages that repeat across documents.

Whole lines: a hash rolls over the hashes of each text's lines, two at a time.  A
chunk begins and ends where these hashes start and stop to repeat in the corpus,
so its boundaries follow from the lines themselves and a passage is cut alike
wherever it stands.  Lines that share a hash are compared byte by byte.

Within lines: every run of the least number of words is named by the smallest
hash of the shorter runs inside it, so equal runs have equal names wherever they
stand.  Neighbouring runs of one name make a piece.  Pieces that repeat as a
whole are found first.  Where different pieces of one name are left, the first copy
of each is compared run by run, which finds the true ends of every passage without
comparing pairs of texts.

The first copy of a passage stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.bitmap import bloom_filter
from warestar.llm.stored import Workspace
from warestar.llm.words import byte_sums, equal_run_hashes, mix, run_hashes, span_hashes, text_blocks, word_spans

NEWLINE = 10
#: Fewer words than this of a line at a passage's edge may be equal by chance and stay with their line.
LEAST_OF_LINE = 5
#: Bits of the map of repeated hashes that every task holds: four million bytes.
FILTER_BITS = 1 << 25
#: Texts are hashed in blocks of about this size, whose arrays fit a processor's cache.
HASHED_BYTES = 1 << 18


class _Block:
    """The words and lines of a block of texts, with the sums that all their hashes share."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.sums = data, bounds, byte_sums(data)
        self.starts, self.ends = word_spans(data, bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(self.data, starts, ends, self.sums)


def rolling_hashes(block: _Block, least_words: int) -> tuple[np.ndarray, ...]:
    """Hashes over two neighbouring lines that hold a word, and over single lines
    of ``least_words``.

    Per hash: its text, first line, number of lines, start and end byte, and the
    hash itself.
    """
    bounds, breaks = block.bounds, np.flatnonzero(block.data == NEWLINE)
    starts, ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    per_text = 1 + np.diff(np.searchsorted(breaks, bounds))
    of = np.repeat(np.arange(len(per_text)), per_text)
    number = np.arange(len(of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    own = block.hashes(starts, ends)
    words = np.searchsorted(block.starts, ends) - np.searchsorted(block.starts, starts)
    pair = np.flatnonzero((of[1:] == of[:-1]) & (words[1:] + words[:-1] > 0))
    long = np.flatnonzero(words >= least_words)
    at, last = np.concatenate([pair, long]), np.concatenate([pair + 1, long])
    digest = np.concatenate([mix(own[pair] * np.uint64(3) + own[pair + 1]), own[long]])
    return of[at], number[at], last - at + 1, starts[at], ends[last], digest


def _sliding(choose: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``size`` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values, width = choose(values[:-width], values[width:]), width * 2
    rest = size - width
    return choose(values[:-rest], values[rest:]) if rest else values


def longest_piece(least_words: int) -> int:
    """How many neighbouring runs can take their name from one place."""
    return least_words - (least_words + 1) // 2 + 1


def word_pieces(block: _Block, least_words: int) -> tuple[np.ndarray, ...]:
    """Pieces of neighbouring runs of ``least_words`` words that have one name.

    Per piece: its text, first word, number of runs and name, and last the place
    of its first word in the block.  A run is in exactly one piece.  The hashes
    of the block's words come with them.
    """
    words = block.hashes(block.starts, block.ends)
    if len(words) < least_words:
        return *[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64), np.empty(0, np.int64), words
    firsts = np.searchsorted(block.starts, block.bounds)
    of = np.repeat(np.arange(len(block.bounds) - 1), np.diff(firsts))
    short = (least_words + 1) // 2
    names = _sliding(np.minimum, equal_run_hashes(words, short), least_words - short + 1)
    at = np.flatnonzero(of[: len(names)] == of[least_words - 1:])
    names, of = names[at], of[at]
    new = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (of[1:] != of[:-1])])[: len(at)])
    runs = np.diff(np.append(new, len(at)))
    first = at[new]
    return of[new], first - firsts[of[new]], runs, names[new], first, words


def _pairs(column: pa.ListArray, first: str, size: str) -> list[np.ndarray]:
    """Per row, the two fields of its structs as an array with two columns."""
    flat = column.flatten()
    both = np.stack([flat.field(name).to_numpy(zero_copy_only=False) for name in (first, size)], axis=1)
    return np.split(both, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))[:-1])


def without_lines(text: str, runs: np.ndarray, least_words: int, spans: np.ndarray = ()) -> tuple[str, int]:
    """The text without its passages of at least ``least_words`` words, and the
    number of lines that went.

    ``runs`` have the first line and the number of lines of each passage, ``spans``
    the first word and the number of words; they overlap.  Of
    the white space on both sides of a passage, the side with more line breaks stays.
    """
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = np.concatenate([[False], (characters != 32) & ((characters < 9) | (characters > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    words, breaks = edges.reshape(-1, 2), np.flatnonzero(characters == NEWLINE)
    line = np.searchsorted(breaks, words[:, 0])
    runs, spans = (np.array(x, np.int64).reshape(-1, 2) for x in (runs, spans))
    first = np.concatenate([np.searchsorted(line, runs[:, 0]), spans[:, 0]])
    end = np.concatenate([np.searchsorted(line, runs.sum(1)), spans.sum(1)])
    opened, closed = (np.bincount(at, minlength=len(words) + 1) for at in (first, end))
    gone = np.concatenate([[False], np.cumsum(opened - closed) > 0])
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    left, at = "", 0
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        inner = int(np.searchsorted(line, line[start], "right"))
        if start and line[start - 1] == line[start] and inner - start < LEAST_OF_LINE and end - inner >= least_words:
            start = inner
        inner = int(np.searchsorted(line, line[end - 1]))
        if end < len(words) and line[end] == line[end - 1] and end - inner < LEAST_OF_LINE and inner - start >= least_words:
            end = inner
        if end - start < least_words:
            continue
        before = text[words[start - 1][1] if start else 0: words[start][0]]
        after = text[words[end - 1][1]: words[end][0] if end < len(words) else len(text)]
        left += text[at: words[start][0] - len(before)]
        at = words[end - 1][1] + len(after)
        if start and end < len(words):
            left += max(before, after, key=lambda space: space.count("\n"))
        elif start or end < len(words):
            left += after if start else before
    left += text[at:]
    return left, len(breaks) - left.count("\n") + (left == "" != text)


def _may_repeat(repeated: DataFrame) -> np.ndarray:
    """One bit for each hash in ``repeated``: a map of fixed size, whatever the corpus."""
    at = F.col("digest").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (repeated.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(digest & 63))")).alias("bits"))
             .toPandas())
    held = np.zeros(FILTER_BITS // 64, np.int64)
    held[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return held.view(np.uint64)


def _passes(held: np.ndarray, digests: np.ndarray) -> np.ndarray:
    at = digests & np.uint64(FILTER_BITS - 1)
    return np.flatnonzero(held[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Neighbouring or long lines that stand in an earlier place too.

    ``lines`` has ``doc_id``, ``row``, ``first``, ``size``, ``digest`` and
    ``chunk``, the bytes.  These are compared where they lie: a hash counts only
    if the smallest and the largest chunk under it are equal, so lines that share
    a hash by chance all stay.  Then only places are joined, not bytes.
    """
    place = F.struct("doc_id", "first")
    kept = (lines.groupBy("digest").agg(F.min(place).alias("kept"), F.min("chunk").alias("least"), F.max("chunk").alias("most"), F.count("*").alias("n"))
            .where("n > 1 and least = most").select("digest", "kept"))
    return lines.select("digest", "row", "doc_id", "first", "size").join(kept, "digest").where(~place.eqNullSafe(F.col("kept"))).select("row", "first", "size")


def repeated_words(work: Workspace, texts: DataFrame, pieces: DataFrame, least_words: int) -> DataFrame:
    """Words that stand in an earlier place too, in runs of ``least_words`` or more.

    ``texts`` has ``doc_id``, ``text`` and ``row``; ``pieces`` those pieces of them
    whose name repeats.  Returns ``row``, ``first`` (word) and ``words``; the spans
    of a text overlap.
    """
    id_type = dict(texts.dtypes)["doc_id"]

    def single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                for _, data, bounds in text_blocks(batch.column("text").slice(k, 1)):
                    words = span_hashes(data, *word_spans(data, bounds))
                    at = np.unique(np.concatenate([np.arange(p["first"], p["first"] + p["runs"]) for p in batch.column("pieces")[k].as_py()]))
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).take(pa.array(np.full(len(at), k))) for c in ("doc_id", "row")), pa.array(at.astype(np.int32)),
                         *(pa.array(h.view(np.int64)) for h in run_hashes(words, at, at + least_words))],
                        ["doc_id", "row", "first", "digest", "check"])

    def with_first(places: DataFrame) -> DataFrame:
        """Add the first place with the same hashes, and whether this one is, or overlaps, it."""
        kept = places.groupBy("digest", "check").agg(F.min(F.struct("doc_id", "first", "row")).alias("kept"))
        stays = (F.col("row") == F.col("kept.row")) & (F.col("first") < F.col("kept.first") + least_words)
        return places.join(kept, ["digest", "check"]).withColumn("stays", stays)

    pieces = work.store(with_first(pieces).select("row", "first", F.col("size").alias("runs"), "name", "stays"))
    # Equal runs have one name: they can only stand in pieces of the same name, or twice in a long piece.
    partly = (pieces.where("stays").groupBy("name").agg(F.count("*").alias("n"), F.max("runs").alias("runs"))
              .where((F.col("n") > 1) | (F.col("runs") > longest_piece(least_words))).select("name"))
    first_copies = work.store(pieces.where("stays").join(partly, "name", "left_semi").groupBy(F.col("row").alias("held")).agg(F.collect_set(F.struct("first", "runs")).alias("pieces")))
    singles = work.store(
        texts.where(bloom_filter(work, first_copies.select("held"))(F.col("row"))).join(first_copies, F.col("row") == F.col("held"))
        .select("doc_id", "row", "text", "pieces").mapInArrow(single_runs, f"doc_id {id_type}, row long, first int, digest long, check long"))
    again = work.store(singles.groupBy("digest").count().where("count > 1").select("digest"))
    singles = work.store(singles.where(bloom_filter(work, again)(F.col("digest"))).join(again, "digest", "left_semi"))
    return (pieces.where("not stays").select("row", "first", (F.col("runs") + (least_words - 1)).alias("words"))
            .unionByName(with_first(singles).where("not stays").select("row", "first", F.lit(least_words).alias("words"))))


def remove_repeated_chunks(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_words: int = 50) -> DataFrame:
    """Every document without the passages that came before.

    A passage has at least ``least_words`` words and may start and end within a
    line.  Each run of so many words in it stands in an earlier place too,
    whatever the white space between them; or it is a run of whole lines, each of
    which does, with a neighbour or by its own length.  Returns ``doc_id``,
    ``removed_lines`` and ``text``, one row per input row.  The copy in the
    smallest id, then place, stays; of a repeated row, both stay, and a copy that
    overlaps the first one in its own text is none.  NULL and empty texts come
    back as they are.  Other columns of ``docs`` play no part.
    """
    work = Workspace(spark, "line-dedup")
    id_type = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))

    longest = longest_piece(least_words)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text"), HASHED_BYTES):
                block = _Block(data, bounds)
                _, _, runs, names, *_ = word_pieces(block, least_words)
                # A name that lasts longer than one place can give it stands twice in the piece.
                found = np.concatenate([rolling_hashes(block, least_words)[-1], names, names[runs > longest]])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["digest"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = may_repeat.value
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text"), HASHED_BYTES):
                block = _Block(data, bounds)
                of, first, lines, starts, ends, digest = rolling_hashes(block, least_words)
                passed = _passes(held, digest)
                chunks = [data[start:end].tobytes() for start, end in zip(starts[passed].tolist(), ends[passed].tolist())]
                yield found(batch, row + of[passed], first[passed], lines[passed], digest[passed], digest[passed], digest[passed], chunks)
                of, first, runs, names, at, words = word_pieces(block, least_words)
                passed = _passes(held, names)
                hashes = run_hashes(words, at[passed], at[passed] + runs[passed] + least_words - 1)
                yield found(batch, row + of[passed], first[passed], runs[passed], names[passed], *hashes, [None] * len(passed))

    def found(batch: pa.RecordBatch, rows: np.ndarray, first: np.ndarray, size: np.ndarray, name: np.ndarray,
              digest: np.ndarray, check: np.ndarray, chunks: list[bytes | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows)) for c in ("doc_id", "row")), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)),
             *(pa.array(h.view(np.int64)) for h in (name, digest, check)), pa.array(chunks, pa.binary())],
            ["doc_id", "row", "first", "size", "name", "digest", "check", "chunk"])

    repeated = work.store(texts.select("text").mapInArrow(name, "digest long").groupBy("digest").count().where("count > 1").select("digest"))
    may_repeat = spark.sparkContext.broadcast(_may_repeat(repeated))
    places = work.store(texts.mapInArrow(
        cut, f"doc_id {id_type}, row long, first int, size int, name long, digest long, check long, chunk binary"))
    lines = repeated_lines(places.where("chunk is not null")).select(
        "row", F.struct("first", F.col("size").alias("lines")).alias("run"), F.lit(None).cast("struct<first:int,words:int>").alias("span"))
    pieces = places.where("chunk is null").drop("chunk").join(repeated.toDF("name"), "name", "left_semi")
    spans = repeated_words(work, texts, pieces, least_words).select(
        "row", F.lit(None).cast("struct<first:int,lines:int>").alias("run"), F.struct("first", "words").alias("span"))
    removed = work.store(lines.unionByName(spans).groupBy(F.col("row").alias("changed"))
                         .agg(F.collect_set("run").alias("runs"), F.collect_set("span").alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 100) for k in range(0, len(batch), 100)):
                found = zip(part.column("text"), _pairs(part.column("runs"), "first", "lines"), _pairs(part.column("spans"), "first", "words"))
                left = [without_lines(text.as_py(), runs, least_words, spans) for text, runs, spans in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([n for _, n in left], pa.int32()), pa.array([text for text, _ in left], pa.string())],
                    ["doc_id", "removed_lines", "text"])

    # Only documents that may change meet their findings; the others stay where they are.
    may_change = bloom_filter(work, removed.select("changed"))(F.col("row"))
    met = texts.where(may_change).join(removed, F.col("row") == F.col("changed"), "left")
    changed = met.where("runs is not null").select("doc_id", "text", "runs", "spans").mapInArrow(remove, f"doc_id {id_type}, removed_lines int, text string")
    same = texts.where(~may_change).unionByName(met.where("runs is null").select("doc_id", "text", "row"))
    return same.select("doc_id", F.lit(0).alias("removed_lines"), "text").unionByName(changed)
