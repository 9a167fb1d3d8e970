"""Benchmark passages in training texts: rare word n-grams as seeds, Smith-Waterman alignment as proof.

A first pass counts in how many documents each benchmark n-gram occurs. In every stretch of successive
n-grams of an item the rarest becomes a seed, so chance phrases rarely are, yet no part of an item is
without one, however often the item itself was copied. A second pass aligns an item's words with the
words around each seed found in a document. Alignment allows changed, added and missing words, so
edited copies are found too. Both passes read whole texts and shuffle only counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import map_batches, read_table, text_bytes
from quire.llm.words import blocks, grams, word_hashes
from quire.session import ship_package

GRAM = 3  # words of a seed
STRETCH = 6  # successive n-grams of which one is a seed
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
LEAST_SCORE = 0.4  # share of the score that an unchanged copy of the item would get
LEAST_WORDS = 50  # or so many words' worth of score, however long the item is
BLOCK_WORDS = 2_000_000  # benchmark words sent to the executors at a time


@dataclass
class Items:
    """Benchmark items of a block: word hashes per item and seed n-grams with their places."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray  # sorted n-gram hashes, repeated for every place
    item: np.ndarray
    place: np.ndarray


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: (score, start, end) with the place in ``text``.

    One row per item word. Within a row, a run of skipped text words is a running maximum, so the row
    needs no loop. The start travels along with the score.
    """
    n = len(text)
    steps = GAP * np.arange(n + 1)
    score, start = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(text == word, MATCH, MISMATCH)
        above = score[1:] + GAP
        value = np.concatenate(([0.0], np.maximum(diagonal, above)))
        origin = np.concatenate(([0], np.where(diagonal >= above, start[:-1], start[1:])))
        fresh = value <= 0
        value[fresh], origin[fresh] = 0.0, np.arange(n + 1)[fresh]
        level = value - steps
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level >= top, np.arange(n + 1), 0))
        score, start = top + steps, origin[source]
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (float(score[at]), int(start[at]), at)
    return best


def _places(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [grams(w, GRAM) for w in words]
    item = np.repeat(np.arange(len(words)), [len(g) for g in found])
    place = np.concatenate([np.arange(len(g)) for g in found]) if found else np.empty(0, int)
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), item, place


def document_counts(docs: DataFrame, known: np.ndarray, text: str) -> dict[int, int]:
    """In how many documents each of the sorted n-grams ``known`` occurs, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, totals = text_bytes(batch, text), np.zeros(len(shared.value), np.int64)
        for a, b in blocks(texts):
            hashes, at = word_hashes(texts[a:b])
            rows = grams(hashes, GRAM)
            hit, which = lookup(rows, shared.value)
            whole = hit + GRAM <= at[np.searchsorted(at, hit, "right")]
            pairs = np.unique(np.column_stack((np.searchsorted(at, hit[whole], "right"), which[whole])), axis=0)
            totals += np.bincount(pairs[:, 1], minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(seen, pa.int64()), "n": pa.array(totals[seen], pa.int64())})

    rows = map_batches(docs.select(text), count, "gram long, n long", rows=100_000).groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in rows.collect()}


def lookup(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of ``values`` that occur in sorted ``known``, and their first index there."""
    if not len(known) or not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # A table of 2**20 leading-bit patterns rules out most values before the search.
    table = np.zeros(1 << 20, bool)
    table[known >> np.uint64(44)] = True
    likely = np.flatnonzero(table[values >> np.uint64(44)])
    at = np.minimum(np.searchsorted(known, values[likely]), len(known) - 1)
    same = known[at] == values[likely]
    return likely[same], at[same]


def choose_seeds(ids: list, words: list[np.ndarray], counts: dict[int, int], known: np.ndarray) -> Items:
    """Of every ``STRETCH`` successive n-grams of an item the rarest, the first of equals."""
    hashes, item, place = _places(words)
    often = np.array([counts.get(i, 0) for i in np.searchsorted(known, hashes).tolist()])
    chosen = np.zeros(len(hashes), bool)
    edges = np.flatnonzero(np.diff(item)) + 1
    for rows in np.split(np.arange(len(hashes)), edges):
        for a in range(max(1, len(rows) - STRETCH + 1)):
            if len(rows):
                chosen[rows[a + int(np.argmin(often[rows[a : a + STRETCH]]))]] = True
    order = np.argsort(hashes[chosen], kind="stable")
    return Items(ids, words, hashes[chosen][order], item[chosen][order], place[chosen][order])


def matches_in(text: np.ndarray, hits: np.ndarray, first: np.ndarray, items: Items) -> list[tuple]:
    """(item id, score, first word, end word) of every item found in a text's words, best place each."""
    windows: dict[int, list[list[int]]] = {}
    for at, k in zip(hits.tolist(), first.tolist()):
        gram = items.seeds[k]
        while k < len(items.seeds) and items.seeds[k] == gram:
            number, size = int(items.item[k]), len(items.words[int(items.item[k])])
            begin = at - int(items.place[k]) - size // 2
            spans = windows.setdefault(number, [])
            if spans and begin <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], begin + 2 * size)
            else:
                spans.append([max(begin, 0), begin + 2 * size])
            k += 1
    found = []
    for number, spans in windows.items():
        item = items.words[number]
        best = max(((score / (MATCH * len(item)), a + s, a + e) for a, b in spans
                    for score, s, e in [align(item, text[a:b])]), key=lambda x: (x[0], -x[1]))
        if best[0] >= min(LEAST_SCORE, LEAST_WORDS / len(item)):
            found.append((items.ids[number], *best))
    return sorted(found, key=lambda x: (-x[1], str(x[0])))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "leaks",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``out``: array of (item_id, score, first_word, end_word), best first; empty if clean.

    Every row of ``docs`` stays. NULL and empty texts are clean. Items of fewer than three words say
    too little to be looked for. A large benchmark is taken in blocks of ``BLOCK_WORDS`` words, each
    with its own passes over the documents.
    """
    ship_package(docs.sparkSession)
    kind = benchmark.schema[item_id].dataType.simpleString()
    spec = f"array<struct<item_id:{kind},score:double,first_word:int,end_word:int>>"
    docs = docs.withColumn(out, F.array().cast(spec)) if out != text else docs
    for ids, words in _benchmark_blocks(benchmark, item_id, item_text):
        known = np.unique(_places(words)[0])
        items = choose_seeds(ids, words, document_counts(docs, known, text), known)
        column = _leak_column(docs.sparkSession, items, spec)
        docs = docs.withColumn(out, F.concat(out, column(F.col(text))))
    return docs


def _benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    ids: list = []
    words: list[np.ndarray] = []
    for row in benchmark.select(item_id, text).where(F.col(text).isNotNull()).distinct().toLocalIterator():
        hashes = word_hashes([row[1].encode()])[0]
        if len(hashes) >= GRAM:
            ids.append(row[0])
            words.append(hashes)
        if sum(map(len, words[-1:])) and len(words) % 1000 == 0 and sum(map(len, words)) >= BLOCK_WORDS:
            yield ids, words
            ids, words = [], []
    if ids:
        yield ids, words


def _leak_column(spark: SparkSession, items: Items, spec: str):
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(spec)
    def leaks(texts: pd.Series) -> pd.Series:
        raw = [t.encode() if t else None for t in texts]
        rows: list[list[dict]] = []
        for a, b in blocks(raw):
            hashes, at = word_hashes(raw[a:b])
            hit, first = lookup(grams(hashes, GRAM), shared.value.seeds)
            cuts = np.searchsorted(hit, at)
            for i in range(b - a):
                mine = slice(cuts[i], cuts[i + 1])
                inside = hit[mine] + GRAM <= at[i + 1]
                found = matches_in(hashes[at[i] : at[i + 1]], hit[mine][inside] - at[i], first[mine][inside],
                                   shared.value) if inside.any() else []
                rows.append([dict(zip(("item_id", "score", "first_word", "end_word"), f)) for f in found])
        return pd.Series(rows, dtype=object)

    return leaks


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every (document, benchmark item) pair of the corpus where the document holds the item."""
    marked = find_benchmark_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                                     read_table(spark, root, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
