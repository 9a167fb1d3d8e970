"""Hard negatives for contrastive training, by Kronecker-packed inner products.

Vectors are scaled to whole numbers, so a score is an exact integer. Several candidates share one
wide number per component, each in a field of its own; one more component adds a bias that keeps
every field's sum from going below zero. Multiplying an anchor with the packed candidates then costs
one product per component for all of them, and the fields of the result are their exact scores.

Anchors and rows are stored in blocks, and every block of anchors meets every block of rows. A first
pass finds each anchor's positives, whose scores bound the negatives that a second pass looks for.
Both keep only the best rows so far, so what leaves a task follows its anchors, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import cut, map_batches, map_stream
from quire.llm.vectors import matrix, whole_vector

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
SCORED_ANCHORS = 256  # anchors scored at a time, which bounds a task's table of scores
OPEN_BLOCKS = 64  # anchor blocks whose best rows a task holds back before it emits them
EXACT = 1 << 53  # whole numbers below this are exact in a double
LONGEST = 2.0 ** 31  # scaled length up to which every inner product fits a 64-bit integer

_ANCHOR_BLOCK = "a_ids binary, a_labels binary, a_vectors binary, numbers binary, bounds binary"


def fields(limit: int) -> int:
    """How many scores of size up to ``limit`` fit one exactly represented number (0: not even one)."""
    count, base = 0, 2 * limit + 1
    while base ** (count + 1) < EXACT:
        count += 1
    return count


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors: one line per anchor, one column per row."""
    lengths = [int((x * x).sum(axis=1).max(initial=0)) for x in (anchors, rows)]
    limit = isqrt(lengths[0] * lengths[1]) + 1  # no inner product, nor a part of one, is larger
    limit += limit >> 40  # squares beyond 2**53 were rounded
    count, base = fields(limit), 2 * limit + 1
    if not count:
        return anchors.astype(np.int64) @ rows.astype(np.int64).T
    groups = -(-len(rows) // count)
    spread = np.zeros((groups * count, rows.shape[1] + 1))
    spread[: len(rows), :-1] = rows
    spread[:, -1] = limit  # the bias, as one more component
    weights = np.array([float(base ** k) for k in range(count)])
    packed = np.tensordot(weights, spread.reshape(count, groups, -1), 1)
    sums = np.column_stack((anchors, np.ones(len(anchors)))) @ packed.T
    scores = np.empty((len(anchors), count * groups))
    for k in range(count):
        higher = np.floor(sums / base)
        scores[:, k * groups : (k + 1) * groups] = sums - higher * base - limit
        sums = higher
    return scores[:, : len(rows)]


def _best(found: list[np.ndarray], most: int) -> list[np.ndarray]:
    """The first ``most`` entries of every key by falling score, then id; ``found`` is [key, score, id]."""
    order = np.lexsort((found[2], -found[1], found[0]))
    key = found[0][order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(key), 1), bool), key[1:] != key[:-1])))
    place = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
    return [x[order[place < most]] for x in found]


def _numbers(buffer: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(buffer, kind)


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _matches(pair: dict, start: int, positives: int, most: int) -> list[np.ndarray]:
    """[slot, score, id] of the rows that may be among the best for a block's anchors from ``start`` on.

    A slot is an anchor's place in its block, or, once positives are known, that of one of its positives.
    """
    ids, labels = _numbers(pair["ids"]), _numbers(pair["labels"])
    part = slice(start, start + SCORED_ANCHORS)
    own, own_labels = _numbers(pair["a_ids"])[part], _numbers(pair["a_labels"])[part]
    left, right = (_numbers(pair[v], np.float64).reshape(n, -1) for v, n in
                   (("a_vectors", len(pair["a_ids"]) // 8), ("vectors", len(ids))))
    width = min(left.shape[1], right.shape[1])  # what one vector lacks counts as zero
    scores = inner_products(left[part, :width], right[:, :width])
    same = own_labels[:, None] == labels
    if not positives:
        usable = same & (own[:, None] != ids)
        if len(ids) > most:
            masked = np.where(usable, scores, np.iinfo(np.int64).min)
            usable &= scores >= np.partition(masked, len(ids) - most, axis=1)[:, len(ids) - most, None]
        line, column = np.nonzero(usable)
        return [line + start, scores[line, column].astype(np.int64), ids[column]]
    low, high = _numbers(pair["bounds"]).reshape(-1, positives, 2)[part].transpose(2, 0, 1)
    line, column = np.nonzero(~same & (scores >= low.min(axis=1)[:, None]) & (scores <= high.max(axis=1)[:, None]))
    score, found = scores[line, column].astype(np.int64), []
    for k in range(positives):
        fits = (score >= low[line, k]) & (score <= high[line, k])
        found.append(_best([(line[fits] + start) * positives + k, score[fits], ids[column[fits]]], most))
    return [np.concatenate(x) for x in zip(*found)]


def _search(anchors: DataFrame, rows: DataFrame, positives: int, most: int) -> DataFrame:
    """(number, slot, score, id, place): the best rows of every slot of every anchor."""

    def emit(numbers: bytes, found: list[np.ndarray]) -> pa.RecordBatch:
        line, slot = np.divmod(found[0], positives or 1)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (_numbers(numbers)[line], slot, found[1], found[2])],
                                          ["number", "slot", "score", "id"])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list[np.ndarray]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                numbers = pair["numbers"]
                if numbers not in best and len(best) >= OPEN_BLOCKS:
                    yield emit(first := next(iter(best)), best.pop(first))
                for start in range(0, len(numbers) // 8, SCORED_ANCHORS):
                    found = _matches(pair, start, positives, most)
                    if numbers in best:
                        found = [np.concatenate(x) for x in zip(best[numbers], found)]
                    best[numbers] = _best(found, most)
        for numbers, found in best.items():
            yield emit(numbers, found)

    # Few, fixed-size blocks of chosen anchors against all rows: each pair of blocks is one row here.
    found = map_stream(anchors.crossJoin(rows), steps, "number long, slot long, score long, id long")
    order = Window.partitionBy("number", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _pack(scale: float, between: tuple[int, int] = (0, 0), positives: int = 0):
    """Turns a batch of anchors or rows into one block; vectors too long for exact scores are left out."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = np.floor(scale * matrix(batch.column("vector")))
        keep = np.sqrt((vectors * vectors).sum(axis=1)) < LONGEST
        block = {name + "s": _column(batch, name)[keep].tobytes() for name in ("id", "label")}
        block["vectors"] = vectors[keep].tobytes()
        if "number" in batch.schema.names:
            block = {"a_" + name: data for name, data in block.items()}
            block |= {"numbers": _column(batch, "number")[keep].tobytes(), "bounds": b""}
        if positives:
            bounds = np.full((batch.num_rows, positives, 2), (1, 0))  # no score is within these
            for i, scores in enumerate(batch.column("scores").to_pylist()):
                for k, score in enumerate(scores):
                    bounds[i, k] = -(-between[0] * score // 100), between[1] * score // 100
            block["bounds"] = bounds[keep].tobytes()
        if keep.any():
            yield pa.RecordBatch.from_pylist([block])

    return step


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: float = 256, positives: int = 5, negatives: int = 3,
                        between: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every row where ``anchors`` is true, searched among all rows.

    Components become floor(scale * component); a score is the inner product of such vectors. An anchor's
    positives are the best ``positives`` other rows of its label. For each of them, the best ``negatives``
    rows of other labels are returned whose score lies between the two percentages of the positive's
    score. Higher scores come first, of equal ones the smaller key. Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score); an anchor without positives or negatives has no row.

    Rows take no part if key, label or vector is NULL, if the vector has a NULL, NaN or infinite entry,
    or if it is so long (2**31 after scaling) that a score need not fit a long. Missing trailing
    components count as zero. Rows that repeat a key take part one by one, but never as each other's
    positive. Equal vectors are kept apart by their keys. Other columns are ignored.
    """
    rows = vectors.where(whole_vector(vector) & F.col(key).isNotNull() & F.col(label).isNotNull())
    fields_of = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    blocks = cut(map_batches(rows.select(*fields_of), _pack(scale), "ids binary, labels binary, vectors binary",
                             BLOCK_ROWS), "row-blocks")
    chosen = cut(rows.where(anchors).select(F.monotonically_increasing_id().alias("number"), *fields_of), "anchors")
    parts = -(-max(chosen.count(), 1) // BLOCK_ANCHORS)

    def anchor_blocks(table: DataFrame, *bounded) -> DataFrame:
        return cut(map_batches(table.repartition(parts), _pack(scale, *bounded), _ANCHOR_BLOCK, BLOCK_ANCHORS), "anchor-blocks")

    near = cut(_search(anchor_blocks(chosen), blocks, 0, positives), "positives")
    scores = near.groupBy("number").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "score"))), lambda x: x["score"]).alias("scores"))
    found = _search(anchor_blocks(chosen.join(scores, "number"), between, positives), blocks, positives, negatives)
    known = near.join(chosen.select("number", F.col("id").alias("anchor_id")), "number").select(
        "number", (F.col("place") - 1).cast("long").alias("slot"), "anchor_id", F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    return found.join(known, ["number", "slot"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
