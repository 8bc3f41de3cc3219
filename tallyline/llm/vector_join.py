"""Near-duplicate vectors by cross-polytope hashing: exact cosine links between vectors that share a hash bucket.

A vector is rotated at random (three rounds of sign flips and a Hadamard transform) and hashed to the axis, with its sign,
that it then lies closest to. Several such hashes make a bucket, several buckets from other rotations make up for near misses,
and so do probes: further buckets in which one hash is replaced by its second best axis.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_workspace
from .components import connected_components
from .tables import bound_batches, likely_in, unit_starts, whole_units, written
from .words import mixed

#: Buckets from independent rotations, and hashes in each. Three hashes of 64-dimensional vectors make two million buckets.
TABLES = 10
HASHES = 3
#: Buckets of more vectors than this are compared in blocks, each two blocks by themselves.
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the number of columns is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def buckets(unit: np.ndarray, groups: np.ndarray, seed: int = 9) -> np.ndarray:
    """For each unit vector ``TABLES`` times its home bucket and one probe per hash, as 64-bit numbers.

    Vectors of different ``groups`` (64-bit numbers) have no bucket in common.
    """
    n, size = unit.shape
    padded = np.zeros((n, 1 << max(1, (size - 1).bit_length())), np.float32)
    padded[:, :size] = unit
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (TABLES, HASHES, 3, padded.shape[1]))
    found = np.empty((n, TABLES, HASHES + 1), np.uint64)
    for table in range(TABLES):
        first, second = np.empty((n, HASHES), np.int64), np.empty((n, HASHES), np.int64)
        for k in range(HASHES):
            x = padded
            for flips in signs[table, k]:
                x = hadamard(x * flips)
            best = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            values = np.take_along_axis(x, best, 1)
            swap = np.abs(values[:, 0]) < np.abs(values[:, 1])
            best[swap], values[swap] = best[swap][:, ::-1], values[swap][:, ::-1]
            first[:, k], second[:, k] = (2 * best + (values < 0)).T
        for probe in range(HASHES + 1):
            code = mixed(groups, table)
            for k in range(HASHES):
                code = mixed(code + (second if probe == k + 1 else first)[:, k].astype(np.uint64), k)
            found[:, table, probe] = code
    return found.reshape(n, -1)


def _matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision and their rows, for vectors of the most common length without null, zero or
    non-finite components. Vectors of other lengths are handled by further calls."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == (np.bincount(lengths).argmax() if len(lengths) else 0))
    some = vectors.take(pa.array(rows))
    values = some.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    with np.errstate(all="ignore"):
        scale = np.abs(values).max(axis=1, initial=0, keepdims=True)
        values = values / scale
        values /= np.linalg.norm(values, axis=1, keepdims=True)
    good = np.isfinite(values).all(axis=1) & (values.shape[1] > 0)
    return values[good], rows[good]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = batch
        while len(left):
            lengths = pc.fill_null(pc.list_value_length(left.column("vector")), 0)
            unit, rows = _matrix(left.column("vector"))
            groups = left.column("group").to_numpy()[rows].view(np.uint64) + np.uint64(unit.shape[1])
            codes = buckets(unit, groups) if len(unit) else np.zeros((0, 1), np.uint64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1, dtype=np.int32) * codes.shape[1]),
                                             pa.array(codes.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*left.take(pa.array(rows)).columns, lists], [*left.schema.names, "buckets"])
            common = int(np.bincount(lengths.to_numpy()).argmax())
            left = left.filter(pc.not_equal(lengths, common))


def _comparer(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts and links of each unit. A pair that shares several buckets counts in the one with the lowest number, and as
        often as the other vector has copies."""
        for rows in whole_units(batches):
            ids, begins = rows.column("id"), unit_starts(rows.column("unit").to_numpy())
            parts, across = rows.column("part").to_numpy(), rows.column("across").to_numpy(zero_copy_only=False)
            bucket, copies = rows.column("bucket").to_numpy(), rows.column("copies").to_numpy()
            counts, first = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for low, high in zip(begins[:-1], begins[1:]):
                unit, good = _matrix(rows.column("vector").slice(low, high - low))
                codes = rows.column("buckets").slice(low, high - low).flatten().to_numpy().reshape(high - low, TABLES, -1)
                linked = unit @ unit.T >= least
                np.fill_diagonal(linked, False)
                if across[low]:
                    linked &= parts[low:high][good][:, None] != parts[low:high][good][None, :]
                a, b = np.nonzero(linked)
                for k in range(0, len(a), 1 << 16):
                    one, two = codes[good[a[k:k + (1 << 16)]]], codes[good[b[k:k + (1 << 16)]]]
                    shared = (one[:, :, :, None] == two[:, :, None, :]).any(axis=3)
                    lowest = np.where(shared, one, np.iinfo(np.int64).max).min(axis=(1, 2))
                    np.add.at(counts, low + good[a[k:k + (1 << 16)]],
                              np.where(lowest == bucket[low], copies[low + good[b[k:k + (1 << 16)]]], 0))
                label = np.arange(len(unit))
                np.fill_diagonal(linked, True)
                while not np.array_equal(label, new := np.where(linked, label, len(label)).min(axis=1, initial=len(label))):
                    label = new
                first[low + good] = low + good[label]
            useful = np.flatnonzero((counts > 0) | (first != np.arange(len(rows))))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(useful)), pa.array(counts[useful]),
                                              ids.take(pa.array(first[useful]))], ["id", "links", "first"])
    return compared


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    group_column: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of one group whose cosine is at least ``least``, and find what is connected.

    Returns for each row its id, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable) and
    ``kept`` (it is that one). Cosines are computed in double precision, so no link is false; one is missed if the vectors
    share no bucket, which at a cosine of 0.98 happens to fewer than one pair in a thousand. Null, zero and non-finite
    vectors, those with null components and those without a group link with nothing. Ids must be unique to be counted apart.

    Equal vectors of a group are linked whatever their number: one of them, that with the smallest id, is hashed and compared,
    and counts as often as it has copies.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    folder = fresh_workspace(spark, "similar-vectors")
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(group_column).alias("group"))
    # Two hashes name a vector within its group; rows that can't link have none.
    usable = F.expr("id IS NOT NULL AND vector IS NOT NULL AND group IS NOT NULL")
    rows = rows.select("id", "vector", F.xxhash64("group").alias("group"), F.when(usable, F.xxhash64("group", "vector")).alias("one"),
                       F.when(usable, F.xxhash64(F.lit(1), "vector", "group")).alias("two"))
    different = (rows.where("one IS NOT NULL").groupBy("one", "two", "group", "vector")
                 .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    hashed = written(different.mapInArrow(_hashed, T.StructType([*different.schema.fields, T.StructField("buckets", T.ArrayType(T.LongType()))])),
                     folder, "hashed")

    entries = hashed.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    met = written(entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), folder, "buckets")
    blocks = F.ceil(F.col("members") / BLOCK)
    placed = (likely_in(entries, "bucket", met.select("bucket")).join(met, "bucket")
              .select("id", "bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("part")))
    other = F.col("other")
    units = (placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("id", "bucket", "part", (F.col("part") != other).alias("across"),
                     F.xxhash64("bucket", F.least("part", other), F.greatest("part", other)).alias("unit")))
    full = units.join(hashed.select("id", "vector", "copies", "buckets"), "id")
    kind = rows.schema["id"].dataType.simpleString()
    found = written(full.repartition("unit").sortWithinPartitions("unit")
                    .mapInArrow(_comparer(least), f"id {kind}, links long, first {kind}"), folder, "links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(), f"{folder}/components")
    linked = (hashed.select("id", "one", "two", "copies").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("one", "two", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")).where("n_links > 0"))
    component = F.coalesce("component_id", "id")
    return (rows.select("id", "one", "two").join(linked, ["one", "two"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
