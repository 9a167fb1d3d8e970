"""SimHash fingerprints and links between those that differ in few bits, by pigeonring filtering.

A text's fingerprint has a bit set where more than half of its shingle hashes do. Equal fingerprints
form one class. To find classes at most two bits apart, the bits are cut into segments that
lie on a ring. If two fingerprints are that close, then from some segment on every chain of successive
segments differs in no more bits than its share of the distance. Short chains have a share below one
bit, so they must be equal: their bits are the key on which fingerprints meet. Longer chains are
then tried one by one, and only pairs that pass them all are linked.

A key that very many fingerprints share would make too many pairs. Those fingerprints meet at the
values one bit away from them instead: two are within two bits of each other exactly if they have such a
value (or one of themselves) in common, and a value has at most 65 fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import components
from quire.llm.tables import cut, map_batches, read_table, text_bytes

SHINGLE_WORDS = 3
SEED = 42
DISTANCE = 2  # bits that linked fingerprints may differ in
SEGMENTS = 5
BITS = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK = 1 << 16  # hashes whose bits are counted at a time


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """XXH64 of every run of three words, joined by single spaces; of all words if there are fewer."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(SHINGLE_WORDS, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())),
                       np.uint64, len(words) - last)


def simhash(hashes: np.ndarray) -> int:
    """The number whose bits are set in over half of the hashes; 0 without hashes."""
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        part = hashes[start : start + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _ring() -> list[list[int]]:
    """Per starting segment, the bit masks of its chains of 1, 2, ... successive segments."""
    edges = [round(BITS * i / SEGMENTS) for i in range(SEGMENTS + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [[sum(masks[(i + k) % SEGMENTS] for k in range(n)) for n in range(1, SEGMENTS + 1)] for i in range(SEGMENTS)]


def _mask(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def near_pairs(classes: DataFrame, most: int = 64) -> DataFrame:
    """(a, b): links among distinct fingerprints at most two bits apart.

    ``classes`` has ``fingerprint`` and ``first``, the name that links use. Where a key is shared by more
    than ``most`` fingerprints, a fingerprint is linked with the first around each common value only;
    that leaves the same groups connected.
    """
    ring = _ring()
    equal = max(n for n in range(1, SEGMENTS) if n * DISTANCE < SEGMENTS)  # segments of chains without room for a difference
    keys = F.array(*[F.col("fingerprint").bitwiseAND(_mask(chains[equal - 1])) for chains in ring])
    keyed = classes.select("fingerprint", "first", F.posexplode(keys).alias("start", "key"))
    crowded = cut(keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-keys")
    meeting = cut(keyed.join(crowded, ["start", "key"]), "fingerprint-keys")

    few = meeting.where(F.col("size") <= most)
    other = few.select("start", "key", F.col("fingerprint").alias("beside"), F.col("first").alias("other"))
    differing = F.col("fingerprint").bitwiseXOR(F.col("beside"))
    within = F.lit(True)
    for length in range(equal + 1, SEGMENTS + 1):  # the last chain is the whole ring: the full distance
        chain = F.array(*[_mask(chains[length - 1]) for chains in ring])[F.col("start")]
        within &= F.bit_count(differing.bitwiseAND(chain)) <= length * DISTANCE // SEGMENTS
    pairs = few.join(other, ["start", "key"]).where(F.col("fingerprint") < F.col("beside")).where(within)

    many = meeting.where(F.col("size") > most).select("fingerprint", "first").distinct()
    values = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(_mask(1 << i)) for i in range(BITS)])
    around = many.select("first", F.explode(values).alias("value")).groupBy("value").agg(
        F.collect_list("first").alias("near")).where(F.size("near") > 1)
    hubs = around.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.select(F.col("first").alias("a"), F.col("other").alias("b")).union(hubs).distinct()


def _describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    prints = [simhash(shingle_hashes(t)) for t in text_bytes(batch, "_text")]
    yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(prints, pa.int64())], ["_key", "fingerprint"])


def link_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Two texts are linked when their fingerprints differ in at most two bits; ``component_id`` is the
    smallest key reachable by links, the row's own included. A text without words, NULL included, has
    fingerprint zero and is linked like any other. Every row stays, repeated ones too. A row with a NULL
    key gets the component of the rows with its fingerprint, NULL if there are none. Other columns are
    ignored.
    """
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = source.schema["_key"].dataType.simpleString()
    prints = cut(map_batches(source, _describe, f"_key {kind}, fingerprint long"), "fingerprints")
    classes = cut(prints.groupBy("fingerprint").agg(F.min("_key").alias("first")), "fingerprint-classes")
    labels = components(near_pairs(classes.where("first is not null")))
    named = classes.join(labels, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("_key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the groups they form."""
    return link_fingerprints(read_table(spark, root, "documents"))
