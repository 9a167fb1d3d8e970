"""Shared steps of the corpus operators: intermediate tables, labelled samples and Arrow batches."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import shared_dir, ship_package

_kept: dict[str, dict] = {}  # per operator module, what its tasks keep in this Python worker


def worker_cache(module: str) -> dict:
    """Objects that an operator's tasks reuse in one Python worker.

    A worker serves many steps. When one of another operator begins, these objects are let go, so
    workers never hold the memory of several operators.
    """
    return _kept.setdefault(module, {})


def _release_others(module: str) -> None:
    others = [name for name in _kept if name != module]
    for name in others:
        del _kept[name]
    if others:
        gc.unfreeze()
        gc.collect()


ARROW_BYTES = 8 << 20  # texts sent to a Python worker at a time


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor never repeats the work before it and
    never sees other rows. Afterwards the JVM's garbage collector is asked to run, since Spark deletes
    a finished step's shuffle files only when the collector finds them unused.
    """
    spark = df.sparkSession
    shared_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema,
                rows: int = 512) -> DataFrame:
    """Apply ``step`` to ``df`` in Arrow batches of at most ``rows`` rows; it may return any number of batches.

    Small batches keep a worker's Python objects few. A step whose result has a fixed size per call
    is better off with large ones.
    """
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield from step(batch.slice(start, rows))

    return map_stream(df, steps, schema, step.__module__)


def map_stream(df: DataFrame, steps: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema,
               module: str | None = None) -> DataFrame:
    """Apply ``steps`` to each partition's stream of Arrow batches, for work that sums up over a partition."""
    ship_package(df.sparkSession)
    # Arrow buffers lie outside the heap; by default one batch may hold 64 MB in each of several copies.
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    module = module or steps.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_others(module)
        yield from steps(batches)

    return df.mapInArrow(run, schema)


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """UTF-8 bytes of a text column of an Arrow batch."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each class 0 and 1 with a text, as (text, label).

    ``usable`` is a condition on ``doc_id`` that keeps held-out rows away. Rows are picked by a hash
    of their id, so the choice does not depend on order or partitions. Repeated label rows of one
    document count once (the larger label). The picked ids are broadcast: 2 * per_class at most.
    """
    known = (labels.where(F.col(label).isin(0, 1) & usable).groupBy("doc_id")
             .agg(F.max(label).cast("int").alias("_label")))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = known.where("_label = 0").orderBy(*order).limit(per_class).union(
        known.where("_label = 1").orderBy(*order).limit(per_class))
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(picked), "doc_id").select("text", F.col("_label").alias("label")))
