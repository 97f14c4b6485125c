"""URL filtering with path rules and an exact cascade of Bloom filters.

A url is judged by the longest rule that fits its host and path.  Where none fits,
a cascade decides whether the host is on a block list.  The first filter holds the
listed hosts of the corpus.  The second holds the other hosts that the first takes
for listed ones, the third the listed hosts that the second takes for others, and
so on until a filter errs no more.  As the levels are built over every host of the
corpus, the answer is exact for all of them, and judging a row takes no join: the
filters are constants in one expression.

The rarer listed hosts are among all hosts, the more bits the first filter spends on
each, so that the next one stays as small however many hosts the corpus has.  A list
too long for filters that every task can hold is looked up by a join instead.

Urls that are null or hold no ``://`` have an empty host and path, which no rule
and no list entry fits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.operators.components import settled

# Bit positions that a key sets at least, and bits of a level for each of them.
HASHES = 5
BITS_PER_HASH = 2
# With BITS_PER_HASH bits, each further position divides the errors of a filter by this.
FEWER_ERRORS = 2.54
# Bits of one level at most; it is sent to all tasks.
MOST_BITS = 1 << 26


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


# Path rules, and domains that are blocked with their subdomains where no rule fits.
RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))
BLOCKED_DOMAINS = tuple(f"{name}.example.{end}" for end in ("com", "net", "org") for name in (
    "ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"))


def with_url_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.char_length(url)))
    lower = "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumns({
        "host": F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), lower.upper(), lower), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))})


def within(host: Column, domain: str) -> Column:
    """True for the domain itself and its subdomains."""
    return (host == domain) | host.endswith("." + domain)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null."""
    out = None
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = within(F.col("host"), r.host) & F.col("path").startswith(r.path)
        found = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def mark_listed(hosts: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(key, listed)`` of distinct ``hosts(key)``: whether a host or a domain above it is in ``blocked(domain)``."""
    labels = F.split("key", "[.]")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    found = blocked.select("domain").distinct().withColumn("found", F.lit(True))
    return (hosts.select("key", F.explode(ends).alias("domain")).join(found, "domain", "left")
            .groupBy("key").agg(F.coalesce(F.max("found"), F.lit(False)).alias("listed")))


class Level(NamedTuple):
    hashes: int
    bits: int
    words: list[int]


def _positions(key: Column, level: int, hashes: int, bits: int) -> Column:
    """The bits that a key sets: two hashes combined, different on every level."""
    a, b = (F.pmod(h, F.lit(1 << 40)) for h in (F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)))
    return F.array(*[F.pmod(a + F.lit(i) * b, F.lit(bits)) for i in range(hashes)])


def level_size(inside: int, outside: int) -> tuple[int, int]:
    """Positions for each key and bits of a filter that takes fewer of the ``outside`` keys than it holds."""
    hashes = max(HASHES, math.ceil(math.log(max(outside, 1) / inside, FEWER_ERRORS)))
    return hashes, max(64, -(-inside * hashes * BITS_PER_HASH // 64) * 64)


def build_level(keys: DataFrame, level: int, hashes: int, bits: int) -> Level:
    """A Bloom filter over ``keys(key)``; each word of bits is combined before the shuffle."""
    at = keys.select(F.explode(_positions(F.col("key"), level, hashes, bits)).alias("at"))
    rows = at.groupBy((F.col("at") / 64).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).collect()
    words = [0] * (bits // 64)
    for r in rows:
        words[r.word] = r["bits"]
    return Level(hashes, bits, words)


def may_hold(key: Column, level: int, f: Level) -> Column:
    words = F.expr(f"cast(split('{','.join(map(str, f.words))}', ',') as array<bigint>)")
    return F.forall(_positions(key, level, f.hashes, f.bits),
                    lambda at: F.getbit(F.get(words, (at / 64).cast("int")), (at % 64).cast("int")) == 1)


def build_cascade(keys: DataFrame) -> list[Level] | None:
    """Levels that are exact for every row of ``keys(key, listed)``, whose keys are distinct.

    None if a level would take more than ``MOST_BITS``.
    """
    inside, outside = keys.filter("listed").select("key"), keys.filter("NOT listed").select("key")
    n, others = inside.count(), outside.count()
    levels: list[Level] = []
    while n:
        hashes, bits = level_size(n, others)
        if bits > MOST_BITS:
            return None
        levels.append(build_level(inside, len(levels), hashes, bits))
        wrong = settled(outside.filter(may_hold(F.col("key"), len(levels) - 1, levels[-1])), "wrong_keys")
        inside, outside, n, others = wrong, inside, wrong.count(), n
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Exact membership: the first level without the key tells which side it is on."""
    out = F.lit(len(levels) % 2 == 1)
    for k in range(len(levels) - 1, -1, -1):
        out = F.when(~may_hold(key, k, levels[k]), F.lit(k % 2 == 1)).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES,
               blocked: DataFrame | Sequence[str] = BLOCKED_DOMAINS,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Id, host, path, the rule that fits (or null) and the verdict of every row.

    ``blocked`` is a DataFrame with a column ``domain``, or a short list of domains.
    """
    parts = with_url_parts(pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")))
    if not isinstance(blocked, DataFrame):
        names = F.array(*map(F.lit, blocked)).cast("array<string>")
        blocked = pages.sparkSession.range(1).select(F.explode(names).alias("domain"))
    hosts = settled(mark_listed(parts.select(F.col("host").alias("key")).distinct(), blocked), "hosts")
    levels = build_cascade(hosts)
    if levels is None:
        parts = parts.join(hosts.select(F.col("key").alias("host"), "listed"), "host")
        listed = F.col("listed")
    else:
        listed = is_listed(F.col("host"), levels)
    rule = matching_rule(rules)
    own = F.when(listed, "block").otherwise("allow")
    return parts.select(F.col("id").alias(id_column), "host", "path", rule["rule"].alias("rule"),
                        F.coalesce(rule["verdict"], own).alias("verdict"))
