"""Exact Jaccard join of word-shingle sets in metric space.

Jaccard distance is a metric, so a pivot divides documents into regions, and the triangle inequality
says which documents near a border must also be compared across it. Distances between unrelated texts
all lie close to 1, where whole documents are useless as pivots. The join therefore starts from the
smallest pivots there are, single shingles, and uses documents as pivots inside the regions:

1. Screening. Linked texts share three quarters of their shingles, so also a known number of the first
   ones in any fixed order. Texts whose first shingles are nearly all their own are linked to nothing.
2. Regions. A remaining text belongs to the region of its rarest shingle and, as a border text, to
   those of as many next-rarest ones as a linked text may lack. Linked texts then share a region.
3. Pivots. In each region the text of the most widespread content is compared with all others. Two
   texts whose distances to it differ by more than the threshold cannot be linked, and two in one
   component need no comparison: a large group of near copies falls to its first pivot. What is left
   of a crowded region is joined again around four times the pivots, that of the others pair by pair.

A region's shingle also bounds every comparison in it. Two texts first meet in the region of the rarest
shingle they share, so they share nothing rarer, and at most what either has from there on.

Shingles are 64-bit hashes; a document's set is counted and compared by them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import components
from quire.llm.tables import cut, map_batches, read_table, text_bytes
from quire.llm.words import shingle_sets

WORDS = 5
REACH = 0.25 + 1e-9  # largest distance of linked texts, with room for rounding
CROWDED = 100  # open pairs a region row, on average, from which on regions are divided by further pivots


def missing(n):
    """How many of a set's ``n`` shingles a linked set may lack: a quarter."""
    return n // 4


def _screened(n):
    """How many shingles beyond ``missing`` the screening looks at."""
    return n // 12 + 1


def _class_of(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _owner(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = [(len(s), _class_of(s) if len(s) else None) for s in shingle_sets(text_bytes(batch, "_text"), WORDS)]
    yield pa.RecordBatch.from_arrays(
        [batch.column("_key"), pa.array([n for n, _ in sets], pa.int64()), pa.array([c for _, c in sets], pa.binary()),
         pa.array([_owner(c) if c else None for _, c in sets], pa.int64())], ["_key", "n", "class", "owner"])


def _first_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = [s for s in shingle_sets(text_bytes(batch, "_text"), WORDS) if len(s)]
    firsts = [s[: missing(len(s)) + _screened(len(s))] for s in sets]
    owners = np.repeat(np.array([_owner(_class_of(s)) for s in sets], np.int64), [len(f) for f in firsts])
    if firsts:
        yield pa.RecordBatch.from_pydict({
            "shingle": pa.array(np.concatenate(firsts).view(np.int64)), "owner": pa.array(owners)})


def _whole_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = list(shingle_sets(text_bytes(batch, "_text"), WORDS))
    sizes = np.array([len(s) for s in sets], np.int32)
    flat = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array([_class_of(s) for s in sets], pa.binary()), pa.array(sizes.astype(np.int64)),
         pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(flat))],
        ["class", "n", "shingles"])


def _places(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rarest shared shingles of each class, as many as a linked set may lack and one more."""
    found, owner, spread, rest = [], [], [], []
    for i, n in enumerate(batch.column("n").to_pylist()):
        often, shingle = (column.to_numpy() for column in batch.column("shared")[i].values.flatten())
        shingle, first = np.unique(shingle, return_index=True)
        often = often[first]
        room = max(missing(n) + 1 - (n - len(shingle)), 0)
        found.append(shingle[np.argsort(often, kind="stable")[:room]])
        owner.append(np.full(len(found[-1]), i))
        spread.append(np.full(len(found[-1]), often.sum() / n))
        rest.append(len(shingle) - np.arange(len(found[-1])))
    if found:
        owner = pa.array(np.concatenate(owner))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found)), batch.column("class").take(owner), batch.column("n").take(owner),
             pa.array(np.concatenate(spread)), pa.array(np.concatenate(rest), pa.int64())],
            ["shingle", "class", "n", "spread", "rest"])


def _common(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    left, right = batch.column("left"), batch.column("right")
    shared = [len(np.intersect1d(left[i].values, right[i].values, assume_unique=True)) for i in range(len(batch))]
    yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("na"), batch.column("nb"),
                                      pa.array(shared, pa.int64())], ["a", "b", "na", "nb", "common"])


def possible_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes whose first shingles (in hash order) occur often enough in other classes."""
    unshared = (map_batches(docs.select("_text"), _first_shingles, "shingle long, owner long").groupBy("shingle")
                .agg(F.min("owner").alias("owner"), F.max("owner").alias("other")).where("owner = other")
                .groupBy("owner").agg(F.count(F.lit(1)).alias("unshared")))
    quarter = F.floor(F.col("n") / 4)
    least = F.floor(F.ceil(3 * F.col("n") / 4) / 12) + 1  # the screened part of the smallest linked set
    return classes.join(unshared, "owner", "left").where(
        quarter + F.floor(F.col("n") / 12) + 1 - F.coalesce("unshared", F.lit(0)) >= least).select("class", "first_key")


def build_regions(sets: DataFrame) -> DataFrame:
    """(shingle, class, n, spread, rest): each class in the regions of its rarest shared shingles.

    Shingles of one class only come first in the order but need no region. ``spread`` is the mean
    number of classes that share the class's shingles; the best pivots have the highest. ``rest`` is how
    many of its shingles are not rarer than the region's.
    """
    rows = sets.select("class", "n", F.explode("shingles").alias("shingle"))
    often = cut(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1"), "shared-shingles")
    shared = rows.join(often, "shingle").groupBy("class", "n").agg(
        F.collect_list(F.struct("often", "shingle")).alias("shared"))
    return cut(map_batches(shared, _places, "shingle long, class binary, n long, spread double, rest long"), "regions")


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, distance) of class pairs, from their whole shingle sets."""
    left = sets.select(F.col("class").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "na", "nb", "left", "right")
    union = F.col("na") + F.col("nb") - F.col("common")
    return cut(map_batches(both, _common, "a binary, b binary, na long, nb long, common long").select(
        "a", "b", (1 - F.col("common") / union).alias("distance"),
        (100 * F.col("common") >= 75 * union).alias("linked")), "distances")


def join_regions(regions: DataFrame, sets: DataFrame) -> DataFrame | None:
    """(node, component) of all classes that have links, or None without regions."""
    regions = regions.withColumns({"component": F.col("class"), "alone": F.lit(True), "near": F.lit(None).cast("double")})
    links, labels, pivots = None, None, 1
    while not regions.isEmpty():
        last = labels is not None and not _crowded(regions)
        chosen = regions if last else cut(_pivots(regions, pivots), "pivots")
        measured = _distances(_open_pairs(regions, chosen, last), sets)
        found = measured.where("linked").select("a", "b")
        if labels is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = components(links)
        if last:
            break
        left = regions.drop("component", "alone").join(chosen.select("shingle", "class"), ["shingle", "class"], "left_anti")
        if pivots == 1:
            left = _near_pivot(left.drop("near"), chosen, measured)
        left = cut(left.join(labels, F.col("class") == F.col("node"), "left").select(
            "shingle", "class", "n", "spread", "rest", F.coalesce("component", "class").alias("component"),
            F.col("component").isNull().alias("alone"), "near"), "regions")
        mixed = left.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.min("n").alias("smallest")).where("low <> high")
        regions = cut(left.join(mixed.select("shingle", "smallest"), "shingle").where(
            7 * F.col("rest") >= 3 * (F.col("n") + F.col("smallest"))).drop("smallest"), "regions")
        pivots *= 4
    return labels


def _pivots(regions: DataFrame, number: int) -> DataFrame:
    """Up to ``number`` rows of each region: those without links first, then those of the most widespread content."""
    row = F.struct(*regions.columns)
    return (regions.groupBy("shingle", F.pmod(F.xxhash64("class"), F.lit(number)).alias("part"))
            .agg(F.max_by(row, F.struct("alone", "spread", "class")).alias("row")).select("row.*"))


def _crowded(regions: DataFrame) -> bool:
    """Whether comparing each text with those outside its region's largest component is too much."""
    parts = regions.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
    sizes = parts.groupBy("shingle").agg(F.sum("rows").alias("rows"), F.max("rows").alias("largest"))
    rows, pairs = sizes.agg(F.sum("rows"), F.sum(F.col("rows").cast("double") * (F.col("rows") - F.col("largest")))).first()
    return bool(rows) and pairs > CROWDED * rows


def _open_pairs(regions: DataFrame, chosen: DataFrame, each_once: bool) -> DataFrame:
    """Pairs (a, b) of a region's texts and its ``chosen`` ones that may be linked and are not in one component."""
    other = chosen.select("shingle", *[F.col(name).alias(f"other_{name}") for name in ("class", "n", "rest", "component", "near")])
    different = F.col("class") < F.col("other_class") if each_once else F.col("class") != F.col("other_class")
    return (regions.join(other, "shingle")
            .where(different & (F.col("component") != F.col("other_component")))
            .where(7 * F.least("n", "other_n", "rest", "other_rest") >= 3 * (F.col("n") + F.col("other_n")))
            .where(F.coalesce(F.abs(F.col("near") - F.col("other_near")) <= REACH, F.lit(True)))
            .select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b")).distinct())


def _near_pivot(regions: DataFrame, chosen: DataFrame, measured: DataFrame) -> DataFrame:
    """Each region row with ``near``, its distance to the region's first pivot; NULL if not measured."""
    both = measured.select("a", "b", "distance").union(measured.select("b", "a", "distance"))
    return (regions.join(chosen.select("shingle", F.col("class").alias("pivot")), "shingle")
            .join(both.select(F.col("a").alias("class"), F.col("b").alias("pivot"), F.col("distance").alias("near")),
                  ["class", "pivot"], "left").drop("pivot"))


def link_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Two texts are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or
    more. A text with fewer words has its whole word sequence as its only shingle; one without words,
    NULL included, is linked with nothing. Rows with equal sets form one class from the start, so
    copies are never compared. ``key`` should be unique.
    """
    docs = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    key_type = docs.schema["_key"].dataType.simpleString()
    described = cut(map_batches(docs, _describe, f"_key {key_type}, n long, class binary, owner long"), "shingle-classes")
    classes = cut(described.where("n > 0").groupBy("class", "n", "owner").agg(
        F.min("_key").alias("first_key"), F.count(F.lit(1)).alias("copies")), "classes")
    possible = cut(possible_classes(docs, classes), "possible-classes")
    texts = docs.join(possible.select(F.col("first_key").alias("_key")), "_key", "left_semi")
    sets = cut(map_batches(texts.where(F.col("_text").isNotNull()), _whole_sets, "class binary, n long, shingles array<long>")
               .where("n > 0"), "shingle-sets")
    labels = join_regions(build_regions(sets), sets)
    known = classes.select("class", "first_key", "copies", F.col("class").alias("component"))
    if labels is not None:
        known = known.drop("component").join(labels, F.col("class") == F.col("node"), "left").withColumn(
            "component", F.coalesce("component", "class"))
    smallest = known.groupBy("component").agg(
        F.min("first_key").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    groups = cut(known.join(smallest, "component").select("class", "component_id"), "near-duplicate-groups")
    return described.join(groups, "class", "left").select(
        F.col("_key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_key").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, one row per document."""
    return link_near_duplicates(read_table(spark, root, "documents"))
