"""URL rules decided by Bloom filter cascades: exact membership without a join.

A rule names a host (with all its subdomains) and a path prefix. Every URL has a few candidate keys,
its host's endings joined with beginnings of its path. A cascade tells listed keys from all other keys
of the corpus: its first Bloom filter holds the listed keys, the next one the other keys that the
first lets through by mistake, the next the listed keys that this one lets through, and so on until a
level makes no mistake. Over the keys it was built for, its answers are exact. Its size follows the
number of rules, not the corpus, so it can be sent to every executor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import cut, read_table
from quire.llm.words import scramble
from quire.session import ship_package


@dataclass(frozen=True)
class Rule:
    action: str  # allow or block
    host: str
    path: str  # starts with a slash

    @property
    def key(self) -> str:
        return self.host + self.path


SITE_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
              Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


class BloomFilter:
    """Bits set for pairs of 64-bit key hashes."""

    def __init__(self, hashes: np.ndarray, rate: float, salt: int):
        self.salt = np.uint64(salt)
        self.tries = max(1, round(-math.log2(rate)))
        self.size = max(64, math.ceil(len(hashes) * self.tries / math.log(2)))
        self.bits = np.zeros(self.size, bool)
        for at in self._places(hashes):
            self.bits[at] = True

    def _places(self, hashes: np.ndarray):
        a, b = scramble(hashes[:, 0] + self.salt), scramble(hashes[:, 1] ^ self.salt) | np.uint64(1)
        for i in range(self.tries):
            yield (a + np.uint64(i) * b) % np.uint64(self.size)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in self._places(hashes):
            found &= self.bits[at]
        return found


class Cascade:
    """Levels of filters that alternately hold listed keys and other keys."""

    def __init__(self) -> None:
        self.levels: list[BloomFilter] = []

    def passes_all(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for level in self.levels:
            found[found] = level.has(hashes[found])
        return found

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """The first level that lacks a key decides: keys that reach an odd number of levels are listed."""
        answer, asking = np.zeros(len(hashes), bool), np.arange(len(hashes))
        for depth, level in enumerate(self.levels):
            asking = asking[level.has(hashes[asking])]
            answer[asking] = depth % 2 == 0
        return answer


def key_hashes(key: Column) -> Column:
    """Two independent 64-bit hashes of a key."""
    return F.array(F.xxhash64(key), F.xxhash64(F.lit("second"), key))


def _matrix(rows) -> np.ndarray:
    return np.array([list(x) for x in rows], np.int64).reshape(-1, 2).view(np.uint64)


def build_cascade(universe: DataFrame, listed: Sequence[str]) -> Cascade:
    """Cascade that is exact for ``listed`` over all keys of ``universe`` (columns key and hashes, distinct).

    The first filter's error rate is the share of listed keys, so about as many other keys slip
    through as there are listed ones; those few come to the driver for the next level.
    """
    spark = universe.sparkSession
    cascade = Cascade()
    if not listed:
        return cascade
    names = spark.createDataFrame([(k,) for k in sorted(set(listed))], "key string")
    mine = _matrix(r[0] for r in names.select(key_hashes(F.col("key"))).collect())
    total = universe.count()
    cascade.levels.append(BloomFilter(mine, min(0.5, len(mine) / max(total, 1)), 1))
    slips = F.pandas_udf(lambda h: pd.Series(cascade.passes_all(_matrix(h))), "boolean")
    others = _matrix(r[0] for r in universe.join(F.broadcast(names), "key", "left_anti")
                     .where(slips(F.col("hashes"))).select("hashes").collect())
    held, left = others, mine
    while len(held):
        cascade.levels.append(BloomFilter(held, 0.5, len(cascade.levels) + 1))
        held, left = left[cascade.levels[-1].has(left)], held
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, shape, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, shape, 2)


def candidate_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """All keys by which a rule could fit: each ending of the host with each path beginning of a rule's length."""
    labels = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.substring(path, 1, n) for n in sorted(set(lengths))]), lambda p: p != "")
    return F.array_distinct(F.flatten(F.transform(endings, lambda e: F.transform(starts, lambda p: F.concat(e, p)))))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest fitting rule's key or NULL) and ``verdict``.

    Of two fitting rules of equal length the one with the longer host decides. A URL that no rule fits
    gets ``default``. Existing columns of these names are replaced; every row stays.
    """
    ship_package(pages.sparkSession)
    host, path = host_and_path(F.col(url))
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path}) if url not in (
        "host", "path", "rule", "verdict") else pages.withColumns({"host": host, "path": path})
    lengths = [len(r.path) for r in rules] or [1]
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = cut(parts.select("host", "path").select(F.explode(keys).alias("key")).distinct()
                   .withColumn("hashes", key_hashes(F.col("key"))), "url-keys")
    actions = sorted({r.action for r in rules})
    cascades = [build_cascade(universe, [r.key for r in rules if r.action == a]) for a in actions]

    @F.pandas_udf("array<int>")
    def action_of(column: pd.Series) -> pd.Series:
        sizes = column.map(len).to_numpy()
        flat = _matrix(h for row in column for h in row)
        answer = np.full(len(flat), -1, np.int32)
        for i, cascade in enumerate(cascades):
            answer[cascade.listed(flat)] = i
        return pd.Series(np.split(answer, np.cumsum(sizes)[:-1])) if len(column) else pd.Series([], dtype=object)

    asked = parts.withColumn("_keys", keys).withColumn("_actions", action_of(F.transform("_keys", key_hashes)))
    fitting = F.filter(F.arrays_zip("_keys", "_actions"), lambda x: x["_actions"] >= 0)
    longest = F.array_max(F.transform(fitting, lambda x: F.struct(
        F.length(x["_keys"]).alias("size"), F.instr(x["_keys"], "/").alias("host_size"),
        x["_keys"].alias("key"), x["_actions"].alias("action"))))
    names = F.array(*[F.lit(a) for a in actions]) if actions else F.array(F.lit(default))
    return asked.withColumn("_best", longest).withColumns({
        "rule": F.col("_best.key"),
        "verdict": F.coalesce(F.get(names, F.col("_best.action")), F.lit(default))}).drop("_keys", "_actions", "_best")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the site rules on every stored page: (page_id, host, path, rule, verdict)."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
