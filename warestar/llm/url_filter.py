"""Judge URLs by allow and block lists with a cascade of Bloom filters.

The first filter holds the listed keys; a second one holds the keys of the
corpus that pass the first by mistake; a third the listed keys that pass the
second by mistake, and so on until none is left.  As the levels are made from
all keys that the corpus can ask for, the answer is exact, and pages are judged
in one pass without a join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.bitmap import bloom_filter
from warestar.llm.stored import Workspace

#: With so many bits for each hash of a key, each hash lets less than a quarter of
#: the other keys pass.
BITS_PER_HASH, LEAST_HASHES, MOST_HASHES = 4, 3, 16
#: So many keys that pass by mistake are no burden to the next level.
FEW = 1 << 20
#: Larger filters are split into arrays of this size (32 MB).
MOST_BITS = 1 << 28
ALLOW, BLOCK = "allow", "block"


def hashes_for(inside: int, outside: int) -> int:
    """How many hashes a level needs so that no more of the other keys pass by
    mistake than it holds keys itself, or than ``FEW``."""
    hashes = LEAST_HASHES
    while outside / 4 ** hashes > max(inside, FEW) and hashes < MOST_HASHES:
        hashes += 1
    return hashes


def split_filter(work: Workspace, keys: DataFrame, n: int, hashes: int, salt: int, most_bits: int) -> Callable[[Column], Column]:
    """A Bloom filter of ``n`` keys, in parts of at most ``most_bits`` bits."""
    key, needed = F.col(keys.columns[0]), max(n, 100) * hashes * BITS_PER_HASH
    parts = -(-needed // most_bits)
    bits = 64 * -(-needed // parts // 64)
    if parts == 1:
        return bloom_filter(work, keys, bits, hashes, salt)

    def part(value: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(-1 - salt), value), F.lit(parts))

    tests = [bloom_filter(work, keys.where(part(key) == p), bits, hashes, salt) for p in range(parts)]
    return lambda value: reduce(lambda rest, p: F.when(part(value) == p, tests[p](value)).otherwise(rest), range(parts), F.lit(False))


def exact_filter(work: Workspace, listed: DataFrame, asked: DataFrame, salt: int = 0,
                 most_bits: int = MOST_BITS) -> Callable[[Column], Column]:
    """A test whether a key of ``asked`` is in ``listed``; both have one column
    of distinct keys.  Other keys may get either answer.

    Its size, which every task holds, is set by the list: 12 to 64 bits for each
    listed key in the first level and fewer in all later ones, whatever the
    number of keys asked for.
    """
    key = asked.columns[0]
    inside = work.store(listed.toDF(key))
    outside = work.store(asked.join(inside, key, "left_anti"))
    levels = []
    while n := inside.count():
        hashes = hashes_for(n, outside.count())
        levels.append(split_filter(work, inside, n, hashes, salt + len(levels), most_bits))
        inside, outside = work.store(outside.where(levels[-1](F.col(key)))), inside

    def is_listed(value: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for depth in reversed(range(len(levels))):
            answer = F.when(levels[depth](value), answer).otherwise(F.lit(depth % 2 == 1))
        return answer

    return is_listed


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first ``://``, up to ``/``, ``?`` or
    ``#``, with ``A``-``Z`` in lower case; then up to ``?`` or ``#``.  Both are
    empty if the URL is NULL or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = ALLOW,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule and verdict for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains if the page's path starts with the
    rule's; the longest fitting rule decides (``block``, if it is listed with
    both verdicts), and ``default`` where none fits.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (host and path, or NULL) and ``verdict``, one
    row per input row.  Rules with a NULL part are left out.  Other columns of
    ``pages`` play no part.

    A page is tested once per pair of host and path lengths in the rules, so the
    expression grows with the number of such pairs, not of rules.
    """
    work = Workspace(spark, "url-filter")
    rules = rules.select("host", "path", "verdict").dropna()
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    shapes = sorted(((r["h"], r["p"]) for r in rules.select(F.length("host").alias("h"), F.length("path").alias("p")).distinct().collect()),
                    key=lambda shape: (-sum(shape), -shape[0]))

    def key(host_chars: int, path_chars: int) -> Column:
        """The rule of this shape that would fit the page; NULL if too short."""
        h, p = F.col("host"), F.col("path")
        whole = (F.length(h) == host_chars) | (F.substring(h, -host_chars - 1, 1) == ".") & (F.length(h) > host_chars)
        tail = F.right(h, F.lit(host_chars)) if host_chars else F.lit("")
        return F.when(whole & (F.length(p) >= path_chars), F.concat(tail, F.substring(p, 1, path_chars)))

    keys = F.array_compact(F.array(*[key(*shape) for shape in shapes])) if shapes else F.array().cast("array<string>")
    asked = work.store(parts.select(F.explode(keys).alias("key")).distinct())
    listed = {verdict: rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key")).distinct()
              for verdict in (BLOCK, ALLOW)}
    tests = {verdict: exact_filter(work, own, asked, salt) for (verdict, own), salt in zip(listed.items(), (0, 500))}

    fits = [F.when(key(*shape).isNotNull() & test(key(*shape)), F.struct(key(*shape).alias("rule"), F.lit(verdict).alias("verdict")))
            for shape in shapes for verdict, test in tests.items()]
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    found = reduce(lambda rest, own: F.coalesce(own, rest), reversed(fits), none)
    return parts.withColumn("found", found).select("page_id", "host", "path", "found.rule", "found.verdict")
