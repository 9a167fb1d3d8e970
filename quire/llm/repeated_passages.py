"""Passages that repeat across documents, also edited ones, by collinear chaining.

Documents are sampled at word k-mers that are the smallest in some window, so two texts that share a
run of 17 words share a sampled k-mer. Every occurrence of a k-mer is first matched with its first document
only, so a passage in n documents gives n matches. The first documents of a
passage's k-mers can each hold just a part of it. Therefore, where shared words are not yet covered by a
passage, longer runs are matched in the same way: the first document with a run of ``LEAST_WORDS`` words
holds a whole passage, so no passage with such an unchanged run is lost. Edited passages may have no such run. Where words are
still not covered, pairs of different k-mers near each other are matched in the same way, with the first document that has both.
If that document resembles the passage too little, and a later one more, an edited passage can still be missed.
Matches of a document pair that keep the same order in both are
chained under gap costs with a Fenwick tree, and the chained stretches are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import cut, map_batches, read_table, text_bytes
from quire.llm.words import blocks, grams, scramble, word_hashes
from quire.session import ship_package

KMER, WINDOW = 6, 12
GAP_COST = 0.05  # per word between matches in either document: sampled k-mers lie up to 12 words apart
LEAST_WORDS = 40
LEAST_SIMILARITY = 0.6
# Every run of LEAST_WORDS words has a sampled k-mer in its first WINDOW places, and so many words from there on.
PART = LEAST_WORDS - WINDOW + 1
# Two k-mers begin a chain if they lie at most so far apart, and one of any use if at least so far.
NEAREST, FARTHEST = LEAST_WORDS // 2 - KMER, int(KMER / GAP_COST)


def sampled_kmers(hashes: np.ndarray) -> np.ndarray:
    """Positions of the k-mers that are the smallest of some ``WINDOW`` successive ones."""
    if not len(hashes):
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, len(hashes)))
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts, keys = text_bytes(batch, "_text"), batch.column("_key")
    for a, b in blocks(texts):
        hashes, at = word_hashes(texts[a:b])
        rows, parts = grams(hashes, KMER), grams(hashes, PART)
        found, part, owner, place = [], [], [], []
        for i in range(b - a):
            mine = rows[at[i] : max(at[i], at[i + 1] - KMER + 1)]
            chosen = sampled_kmers(mine)
            found.append(mine[chosen])
            inside = chosen + PART <= at[i + 1] - at[i]
            part.append(pa.array(parts[at[i] + chosen[inside]].view(np.int64)))
            part.append(pa.nulls(len(chosen) - len(part[-1]), pa.int64()))
            place.append(chosen)
            owner.append(np.full(len(chosen), a + i))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), pa.concat_arrays(part), keys.take(pa.array(np.concatenate(owner))),
             pa.array(np.concatenate(place).astype(np.int32))], ["seed", "part", "key", "place"])


def _whole_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """All runs of ``LEAST_WORDS`` words that have one of ``places`` among their first ``WINDOW`` words."""
    texts, keys, places = text_bytes(batch, "_text"), batch.column("_key"), batch.column("places")
    for a, b in blocks(texts):
        hashes, at = word_hashes(texts[a:b])
        rows = grams(hashes, LEAST_WORDS)
        found, owner, place = [], [], []
        for i in range(b - a):
            wanted = np.zeros(max(at[i + 1] - at[i] - LEAST_WORDS + 1, 0), bool)
            near = (places[a + i].values.to_numpy()[:, None] - np.arange(WINDOW)).ravel()
            wanted[near[(near >= 0) & (near < len(wanted))]] = True
            place.append(np.flatnonzero(wanted))
            found.append(rows[at[i] + place[-1]])
            owner.append(np.full(len(place[-1]), a + i))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), keys.take(pa.array(np.concatenate(owner))),
             pa.array(np.concatenate(place).astype(np.int32))], ["seed", "key", "place"])


def _reach(spans: list[dict], places: np.ndarray) -> np.ndarray:
    """For each place the farthest end of a span that starts there or before, 0 if there is none."""
    spans = sorted((s["start"], s["end"]) for s in spans)
    ends = np.maximum.accumulate([0] + [end for _, end in spans])
    return ends[np.searchsorted([start for start, _ in spans], places, "right")]


def _near_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pairs of different shared k-mers near each other, ``open`` where one of them lies in no passage of the document.

    Pairs inside a passage that an earlier document has word for word are left out: it has the same pair. So
    are pairs of k-mers that are not ``loose``, which lie in passages everywhere.
    """
    for i, key in enumerate(batch.column("key").to_pylist()):
        kmers, spans = batch.column("kmers")[i].values, batch.column("spans")[i].as_py() or []
        places, seeds, loose = (kmers.field(name).to_numpy(zero_copy_only=False) for name in ("place", "seed", "loose"))
        if not loose.any():
            continue
        # A k-mer comes again within a window only where the text repeats its last few words; one place is enough there.
        once = np.unique(np.column_stack((seeds, places // WINDOW)), axis=0, return_index=True)[1]
        order = once[np.argsort(places[once], kind="stable")]
        places, seeds, loose = places[order].astype(np.int64), seeds[order].view(np.uint64), loose[order]
        known, copied = _reach(spans, places) >= places + KMER, _reach([s for s in spans if s["same"]], places)
        low, high = np.searchsorted(places, places + NEAREST), np.searchsorted(places, places + FARTHEST, "right")
        for start in range(0, len(places), 1 << 14):
            count = (high - low)[start : start + (1 << 14)]
            a = np.repeat(np.arange(start, start + len(count)), count)
            b = low[a] + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            kept = (loose[a] | loose[b]) & (seeds[a] != seeds[b]) & (copied[a] < places[b] + KMER)
            a, b = a[kept], b[kept]
            pair = scramble(scramble(seeds[a]) + seeds[b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair.view(np.int64)), pa.array(np.full(len(a), key, np.int64)), pa.array(seeds[a].view(np.int64)),
                 pa.array(places[a].astype(np.int32)), pa.array(seeds[b].view(np.int64)), pa.array(places[b].astype(np.int32)),
                 pa.array(~(known[a] & known[b]))], ["pair", "key", "seed", "place", "next_seed", "next_place", "open"])


def _kmer_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places here and there of k-mer matches, from packed matches of k-mers and of whole runs.

    A whole run counts as its first and last k-mer. Of runs that follow each other word by word in
    both texts the first, the last and every ``WINDOW``-th are enough.
    """
    here, there, whole = matches >> 32, (matches & 0xFFFFFFFF) >> 1, (matches & 1).astype(bool)
    a, b = here[whole], there[whole]
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    joined = (np.diff(a) == 1) & (np.diff(b) == 1)
    inner = np.concatenate(([False], joined)) & np.concatenate((joined, [False])) if len(a) else np.zeros(0, bool)
    kept = ~inner | (a % WINDOW == 0)
    a, b, last = a[kept], b[kept], LEAST_WORDS - KMER
    pairs = np.unique(np.column_stack((np.concatenate((here[~whole], a, a + last)),
                                       np.concatenate((there[~whole], b, b + last)))), axis=0)
    return pairs[:, 0], pairs[:, 1]


class Fenwick:
    """Largest (value, index) over a prefix of positions."""

    def __init__(self, size: int):
        self.best = [(-np.inf, -1)] * (size + 1)

    def put(self, at: int, value: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            self.best[at] = max(self.best[at], value)
            at += at & -at

    def before(self, at: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while at > 0:
            found = max(found, self.best[at])
            at -= at & -at
        return found


def chains(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Stretches (start, end, start there, end there) of matches in the same order in both texts.

    A match adds its words; every word skipped on either side costs ``GAP_COST``. Costs are sums over
    both sides, so the best earlier match is a prefix maximum. Chains are taken from the best down.
    """
    order = np.lexsort((-there, here))
    here, there = here[order], there[order]
    rank = np.searchsorted(np.unique(there), there)
    tree, scores, before = Fenwick(int(rank.max()) + 1), [], []
    for i, (a, b, r) in enumerate(zip(here.tolist(), there.tolist(), rank.tolist())):
        value, j = tree.before(r)
        gain = value - GAP_COST * (a + b)
        scores.append(KMER + max(gain, 0.0))
        before.append(j if gain > 0 else -1)
        tree.put(r, (scores[-1] + GAP_COST * (a + b), i))
    used, found = np.zeros(len(here), bool), []
    for i in np.argsort(-np.array(scores), kind="stable").tolist():
        if used[i]:
            continue
        last, first = i, i
        while i >= 0 and not used[i]:
            used[i], first = True, i
            i = before[i]
        found.append((int(here[first]), int(here[last]) + KMER, int(there[first]), int(there[last]) + KMER))
    return [c for c in found if min(c[1] - c[0], c[3] - c[2]) >= LEAST_WORDS // 2]


def similarity(a: np.ndarray, b: np.ndarray, width: int = 4096) -> float:
    """Share of words in a longest common subsequence of two word sequences.

    The alignment table is kept as bits, one integer for ``width`` words of ``b``: a bit is cleared
    where the common subsequence grows. Additions carry over from one stretch of ``b`` to the next.
    """
    total_words, least = len(a) + len(b), min(len(a), len(b))
    # Words that both begin or end with always belong to a longest common subsequence.
    differ = np.flatnonzero(a[:least] != b[:least])
    begin = int(differ[0]) if len(differ) else least
    a, b, least = a[begin:], b[begin:], least - begin
    differ = np.flatnonzero(a[len(a) - least :][::-1] != b[len(b) - least :][::-1])
    end = int(differ[0]) if len(differ) else least
    a, b = a[: len(a) - end], b[: len(b) - end]
    words, carried, common = a.tolist(), [0] * len(a), begin + end
    for start in range(0, len(b), width):
        places: dict[int, int] = {}
        part = b[start : start + width].tolist()
        for i, word in enumerate(part):
            places[word] = places.get(word, 0) | 1 << i
        row = full = (1 << len(part)) - 1
        for i, word in enumerate(words):
            hits = row & places.get(word, 0)
            total = row + hits + carried[i]
            carried[i] = total >> len(part)
            row = (total & full) | (row ^ hits)
        common += len(part) - row.bit_count()
    return 2.0 * common / max(total_words, 1)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that a document shares with an earlier one (by ``key``).

    Columns: ``key``, start_word, end_word, source_id, source_start, source_end, similarity. Passages
    have at least ``LEAST_WORDS`` words. NULL, empty and short texts have none; repeated rows of a key
    count as one document. ``key`` must be an integer column.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text")).where("_text is not null")
    seeds = cut(map_batches(docs, _seeds, "seed long, part long, key long, place int"), "seeds")
    parts = cut(_with_first(seeds.where("part is not null").select(F.col("part").alias("seed"), "key", "place"), "first-parts"),
                "shared-parts")
    ends = F.explode(F.array(*[F.struct((F.col("place") + n).alias("place"), (F.col("there") + n).alias("there"))
                               for n in (0, PART - KMER)])).alias("at")
    shared = cut(_with_first(seeds.select("seed", "key", "place"), "first-seeds"), "shared-seeds")
    pairs = shared.union(
        parts.select("key", "source", ends).select("key", "source", "at.*"))
    passages = cut(_aligned(docs, _chained(pairs, whole=False)), "passages-of-seeds")
    spans = passages.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    near = _open_places(parts, spans).groupBy(F.col("key").alias("_key")).agg(F.collect_set("place").alias("places"))
    runs = cut(map_batches(docs.join(near, "_key"), _whole_runs, "seed long, key long, place int"), "whole-runs")
    more = _uncovered(_with_first(runs, "first-runs"), spans, F.col("place"), F.col("place") + LEAST_WORDS)
    passages = cut(passages.union(_aligned(docs, _chained(more, whole=True))).distinct(), "passages-of-runs")
    rest = _chained(_with_first_pair(shared, passages), whole=False)
    return passages.union(_aligned(docs, rest)).distinct().select(
        F.col("key").alias(key), F.col("start").alias("start_word"), F.col("end").alias("end_word"),
        F.col("source").alias("source_id"), F.col("there").alias("source_start"), F.col("there_end").alias("source_end"),
        "similarity")


def _uncovered(matches: DataFrame, spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """Matches with an earlier document whose words from ``start`` to ``end`` lie in none of their document's ``spans``."""
    inside = F.exists("spans", lambda s: (s["start"] <= start) & (s["end"] >= end))
    return matches.where("source < key").join(spans, "key", "left").where(~F.coalesce(inside, F.lit(False))).drop("spans")


def _open_places(parts: DataFrame, spans: DataFrame) -> DataFrame:
    """All occurrences of those parts around which some document may share a run outside its ``spans``.

    The first document with such a run must be found too, so occurrences inside spans are among them.
    A part is told by its first place.
    """
    first = F.greatest(F.col("place") - WINDOW + 1, F.lit(0))
    # Stored first, so that Spark can split the occurrences of a very common part over several tasks.
    wanted = cut(_uncovered(parts, spans, first, F.col("place") + LEAST_WORDS).select("source", "there").distinct(), "open-parts")
    return parts.join(wanted, ["source", "there"], "left_semi")


def _chained(pairs: DataFrame, whole: bool) -> DataFrame:
    """Chains (key, source, start, end, there, there_end) of k-mer matches, or of matches of ``whole`` runs."""
    packed = F.shiftleft(F.col("place").cast("long"), 32) + F.col("there").cast("long") * 2 + int(whole)
    matches = (pairs.where("source < key").groupBy("key", "source").agg(F.collect_set(packed).alias("matches"))
               .where(F.size("matches") >= (1 if whole else 2)))

    @F.pandas_udf("array<struct<start:int,end:int,there:int,there_end:int>>")
    def chained(column: pd.Series) -> pd.Series:
        return column.map(lambda m: [dict(zip(("start", "end", "there", "there_end"), c)) for c in chains(*_kmer_matches(m))])

    return cut(matches.select("key", "source", F.explode(chained("matches")).alias("c")).select(
        "key", "source", "c.*"), "chains")


def _with_first(seeds: DataFrame, name: str) -> DataFrame:
    """Occurrences of seeds that several documents hold, each with the seed's first place: (key, source, place, there).

    The first document's own occurrences are among them, with itself as the source.
    """
    first = cut(seeds.groupBy("seed").agg(F.min(F.struct("key", "place")).alias("first"), F.max("key").alias("last"))
                .where("first.key < last").select("seed", "first"), name)
    return seeds.join(first, "seed").select("key", F.col("first.key").alias("source"), "place", F.col("first.place").alias("there"))


def _with_first_pair(shared: DataFrame, passages: DataFrame) -> DataFrame:
    """K-mer matches with the first document that has two k-mers near each other, where ``passages`` leave one of them out."""
    spans = passages.groupBy("key").agg(F.collect_set(F.struct("start", "end", (F.col("similarity") == 1).alias("same"))).alias("spans"))
    # A k-mer is told by its first place.
    loose = cut(_uncovered(shared, spans, F.col("place"), F.col("place") + KMER).select("source", "there").distinct(), "loose-kmers")
    marked = shared.join(loose.withColumn("loose", F.lit(True)), ["source", "there"], "left").select(
        "key", F.struct("place", F.xxhash64("source", "there").alias("seed"), F.coalesce("loose", F.lit(False)).alias("loose")).alias("kmer"))
    kmers = marked.groupBy("key").agg(F.collect_set("kmer").alias("kmers"))
    near = cut(map_batches(kmers.join(spans, "key", "left"), _near_pairs,
                           "pair long, key long, seed long, place int, next_seed long, next_place int, open boolean"), "near-pairs")
    first = cut(near.groupBy("pair").agg(F.min("key").alias("source"), F.max(F.when(F.col("open"), F.col("key"))).alias("last"))
                .where("source < last").select("pair", "source"), "first-pairs")
    near = cut(near.join(first, "pair"), "shared-pairs")
    # Texts may repeat a pair many times, so documents are paired first and their k-mers matched after that.
    both = cut(near.where("open and source < key").select("key", "source").distinct(), "document-pairs")
    ends = F.explode(F.array(F.struct("seed", "place"), F.struct(F.col("next_seed").alias("seed"), F.col("next_place").alias("place"))))
    held = near.select("key", "open", ends.alias("at")).groupBy("key", "at.seed", "at.place").agg(F.max("open").alias("open"))
    there = held.select(F.col("key").alias("source"), "seed", F.col("place").alias("there"))
    return both.join(held.where("open"), "key").join(there, ["source", "seed"]).select("key", "source", "place", "there")


def _aligned(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Chains with the similarity of their words, both sides widened by half a window first."""
    margin = WINDOW + KMER
    wide = found.select("key", "source", F.greatest(F.col("start") - margin, F.lit(0)).alias("start"),
                        (F.col("end") + margin).alias("end"),
                        F.greatest(F.col("there") - margin, F.lit(0)).alias("there"), (F.col("there_end") + margin).alias("there_end"))
    wanted = wide.select("key", "start", "end").union(wide.select("source", "there", "there_end")).distinct()
    asked = wanted.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def extract(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i, (raw, spans) in enumerate(zip(text_bytes(batch, "_text"), batch.column("spans").to_pylist())):
            hashes = word_hashes([raw])[0].view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "owner": pa.array([batch.column("_key")[i].as_py()] * len(spans), pa.int64()),
                "from": pa.array([s["start"] for s in spans], pa.int32()), "to": pa.array([s["end"] for s in spans], pa.int32()),
                "words": pa.array([hashes[s["start"] : s["end"]] for s in spans], pa.list_(pa.int64()))})

    words = cut(map_batches(docs.join(asked, "_key"), extract, "owner long, from int, to int, words array<long>"), "passages")
    mine = words.select(F.col("owner").alias("key"), F.col("from").alias("start"), F.col("to").alias("end"), F.col("words").alias("a"))
    other = words.select(F.col("owner").alias("source"), F.col("from").alias("there"), F.col("to").alias("there_end"), F.col("words").alias("b"))

    @F.pandas_udf("start int, end int, there int, there_end int, similarity double")
    def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_trimmed(x, y) for x, y in zip(a, b)], columns=["start", "end", "there", "there_end", "similarity"])

    at = F.col("m")
    return (wide.join(mine, ["key", "start", "end"]).join(other, ["source", "there", "there_end"])
            .withColumn("m", compare("a", "b")).select(
                "key", "source", (F.col("start") + at["start"]).alias("start"), (F.col("start") + at["end"]).alias("end"),
                (F.col("there") + at["there"]).alias("there"), (F.col("there") + at["there_end"]).alias("there_end"),
                at["similarity"].alias("similarity"))
            .where((F.col("end") - F.col("start") >= LEAST_WORDS) & (F.col("similarity") >= LEAST_SIMILARITY)).distinct())


def _trimmed(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, int, float]:
    """Both stretches cut to their first and last shared words in a row, with the similarity between."""
    runs, others = grams(a.view(np.uint64), 3), grams(b.view(np.uint64), 3)
    shared, back = np.isin(runs, others).nonzero()[0], np.isin(others, runs).nonzero()[0]
    if not len(shared):
        return 0, 0, 0, 0, 0.0
    s, e, t, u = int(shared[0]), int(shared[-1]) + 3, int(back[0]), int(back[-1]) + 3
    return s, e, t, u, similarity(a[s:e], b[t:u])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, root, "documents"))
