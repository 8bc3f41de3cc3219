"""Exact self-join of texts on the Jaccard similarity of their word n-grams, by partitioning the universe of n-grams.

Two sets of which the larger has ``n`` members and whose similarity is at least ``J`` differ in few members. So when all
possible members are dealt by a hash into more segments than that, the two sets agree on at least one whole segment; or,
with fewer segments, they differ in one segment by at most one member. Each set therefore emits signatures: for some
segments that of its part, for others also those of its part with any one member left out. How many segments there are
and which kind they get is chosen for each band of set sizes by a cost model. Larger sets emit a few signatures more than
they must, and then have to share as many more, which few do by chance. Pairs that differ in too many members by a short
digest are left out, and the sets of the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_workspace
from .components import connected_components
from .tables import bound_batches, likely_in, unit_starts, whole_units, written
from .words import hashed_words, mixed, shingles, slices

#: Ratio between the largest and the smallest set size of a band.
BAND_RATIO = 1.5
#: Cost model: n-grams that unrelated texts have in common (a licence note, a footer), and what comparing the pairs that
#: agree through these alone costs, in signatures, if every text had such partners.
SHARED_MEMBERS = 50
#: Signatures beyond the needed ones in bands without one-deletion signatures. Similar sets share one more than this.
SPARE = 3
#: A signature of more texts than this isn't turned into pairs; its texts are compared in blocks.
CROWD = 16
#: Texts and set members in a block. Each two blocks of a crowd are compared in one piece of work.
BLOCK_TEXTS = 1024
BLOCK_MEMBERS = 1 << 20
COMPARISON_COST = 500.0


def most_differences(size: int, percent: int) -> int:
    """Members in which a set of this size can differ from any set that is ``percent`` similar to it."""
    return size * (100 - percent) // percent


@cache
def band_starts(percent: int) -> np.ndarray:
    ratio = max(BAND_RATIO, 120 / percent)
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, round(starts[-1] * ratio)))
    return np.array(starts)


@cache
def allocation(band: int, percent: int) -> tuple[int, int]:
    """Segments of the band that get one-deletion signatures, and those that get only their own.

    A segment of the first kind covers two differences, one of the second kind one; together they must cover one more
    than the largest set of the band can have. Of all such choices the one with the lowest cost is taken: signatures to
    emit, plus comparisons expected from parts that agree by chance.
    """
    low, high = band_starts(percent)[band], band_starts(percent)[band + 1] - 1
    needed = most_differences(int(high), percent) + 1
    size = (low + high) / 2
    deletions = np.arange((needed + 1) // 2 + 1)
    plain = np.maximum(needed - 2 * deletions, 0)
    members = size / (deletions + plain)
    overlap = SHARED_MEMBERS / (SHARED_MEMBERS + size)
    same = overlap ** members
    nearly = same + members * overlap ** (members - 1) * (1 - overlap)
    cost = plain * (1 + COMPARISON_COST * same) + deletions * (1 + members + COMPARISON_COST * nearly)
    best = int(np.argmin(cost))
    return int(deletions[best]), int(plain[best])


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of distinct 64-bit members; sets at least ``percent`` similar share one or more."""
    size = len(members)
    if not size:
        return np.zeros(0, np.uint64)
    starts, needed = band_starts(percent), most_differences(size, percent) + 1
    first, last = np.searchsorted(starts, [size, size * 100 // percent], side="right") - 1
    found = []
    for band in range(first, last + 1):
        with_deletions, plain = allocation(band, percent)
        spare = 0 if with_deletions or plain == 1 else SPARE
        n_segments = with_deletions + plain + spare
        segment = (mixed(members, 2 * band + 1) % np.uint64(n_segments)).astype(np.int64)
        codes = mixed(members, 2 * band + 2)
        sums = np.zeros(n_segments, np.uint64)
        np.add.at(sums, segment, codes)
        counts = np.bincount(segment, minlength=n_segments)
        credit = np.minimum(counts, np.where(np.arange(n_segments) < with_deletions, 2, 1))
        covered = np.cumsum(credit)
        tags = mixed(np.arange(n_segments, dtype=np.uint64), 2 * band + 3)
        if covered[-1] >= needed + spare:
            used = int(np.searchsorted(covered, needed + spare)) + 1
            chosen = np.flatnonzero(credit[:used])
            deleted = (segment < min(used, with_deletions)) & (counts[segment] > 1)
        else:
            # Its members crowd into few segments. Similar sets may then agree only on empty ones, and do so as well.
            chosen, deleted = np.arange(n_segments), segment < with_deletions
        marks = [sums[chosen] + tags[chosen]]
        if with_deletions:
            marks.append(sums[segment[deleted]] - codes[deleted] + tags[segment[deleted]])
        # The lowest bit tells whether similar sets share one signature of this band at least, or SPARE more.
        found.append(mixed(np.concatenate(marks), 1) >> np.uint64(1) << np.uint64(1) | np.uint64(spare > 0))
    return np.unique(np.concatenate(found))


def parities(members: np.ndarray) -> np.ndarray:
    """For each of about as many bits as there are members, whether an odd number of members falls on it.

    A member that only one of two sets has changes one bit, so sets differ in as many members as bits, or more. There are
    a power of two of 64-bit words; the halves of a longer digest, joined by exclusive or, give the next shorter one.
    """
    bits = 64 << max(0, (len(members) - 1) // 64).bit_length()
    counts = np.bincount((mixed(members, 103) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def likely_linked(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` without those whose sizes or parities show that they are less than ``percent`` similar."""
    facts = profiles.select("id", "size", "parities")
    both = (pairs.join(facts.select(F.col("id").alias("a"), F.struct("size", "parities").alias("one")), "a")
            .join(facts.select(F.col("id").alias("b"), F.struct("size", "parities").alias("two")), "b")
            .select("a", "b", F.least("one", "two").alias("small"), F.greatest("one", "two").alias("large"))
            .where(f"100 * small.size >= {percent} * large.size"))
    apart = F.expr("""
        CASE WHEN size(large.parities) > 2 * size(small.parities) THEN 0L
             ELSE aggregate(transform(small.parities, (word, i) -> bit_count(word ^ large.parities[i] ^ IF(
                                size(large.parities) > size(small.parities), large.parities[i + size(small.parities)], 0L))),
                            0L, (total, n) -> total + n) END""")
    return (both.select("a", "b", (F.col("small.size") + F.col("large.size")).alias("members"), apart.alias("apart"))
            .where(f"100 * (members - apart) >= {percent} * (members + apart)").select("a", "b").distinct())


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    values, begins = shingles(*hashed_words(texts, fold_case=True), width)
    for low, high in zip(begins[:-1], begins[1:]):
        yield np.unique(values[low:high])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _profiler(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, first, second, digests, marks = [], [], [], [], []
                for members in _sets(part.column("text"), width):
                    sizes.append(len(members))
                    first.append(np.sum(mixed(members, 101), dtype=np.uint64))
                    second.append(np.sum(mixed(members, 102), dtype=np.uint64))
                    digests.append(parities(members))
                    marks.append(signatures(members, percent))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
                     pa.array(np.array(second, np.uint64).view(np.int64)), _lists(digests), _lists(marks)],
                    ["id", "size", "digest_a", "digest_b", "parities", "signatures"])
    return profiles


def _members(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), _lists(list(_sets(part.column("text"), width)))],
                                                 ["id", "members"])
    return members


def shared_members(lengths: np.ndarray, members: np.ndarray) -> np.ndarray:
    """How many members each two sets have in common; the sets stand one after the other in ``members``."""
    n = len(lengths)
    shared = np.zeros((n, n), np.float32)
    owner = np.repeat(np.arange(n), lengths)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    _, starts, counts = np.unique(members, return_index=True, return_counts=True)
    few = counts[counts <= CROWD]
    for times in np.flatnonzero(np.bincount(few, minlength=2)[2:]) + 2:  # members of few sets, pair by pair
        at = starts[counts == times]
        for i in range(times):
            for j in range(i + 1, times):
                np.add.at(shared, (owner[at + i], owner[at + j]), 1)
    shared += shared.T
    common = np.flatnonzero(counts > CROWD)  # members of many sets, as columns of a 0/1 matrix
    step = max(1, (1 << 22) // n)
    for k in range(0, len(common), step):
        some = common[k:k + step]
        rows = np.zeros((n, len(some)), np.float32)
        column = np.repeat(np.arange(len(some)), counts[some])
        at = np.repeat(starts[some] - np.concatenate([[0], np.cumsum(counts[some])[:-1]]), counts[some]) + np.arange(len(column))
        rows[owner[at], column] = 1
        shared += rows @ rows.T
    return shared


def _linked(lengths: np.ndarray, members: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first one that it is connected with by links between these sets."""
    shared = shared_members(lengths, members)
    linked = 100 * shared >= percent * (lengths[:, None] + lengths[None, :] - shared)
    np.fill_diagonal(linked, True)
    first = np.arange(len(lengths))
    while True:
        least = np.where(linked, first[None, :], len(first)).min(axis=1)
        if np.array_equal(least, first):
            return first
        first = least


def _comparer(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_units(batches):
            ids, sets, units = rows.column("id"), rows.column("members"), rows.column("unit").to_numpy()
            lengths, members = pc.list_value_length(sets).to_numpy(), sets.flatten().to_numpy()
            ends, begins = np.cumsum(lengths), unit_starts(units)
            first = np.concatenate([low + _linked(lengths[low:high], members[ends[low] - lengths[low]:ends[high - 1]], percent)
                                    for low, high in zip(begins[:-1], begins[1:])])
            other = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(other)), ids.take(pa.array(first[other]))], ["a", "b"])
    return compared


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3,
                  percent: int = 90) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` between their sets of ``width``-word shingles.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct shingles; a text with fewer words than
    ``width`` has one, a null or blank text none) and ``component_id``, the smallest id reachable by links. A-Z and a-z
    are equal. Texts without shingles, and rows with a null id, link with nothing. Rows that share an id are one node.
    Other columns are not read. Any one group may hold most of the rows: texts with equal sets are represented by one of
    them, and large groups of candidates are compared block by block.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = fresh_workspace(spark, "similar-texts")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    profiles = written(texts.mapInArrow(_profiler(width, percent), f"id {kind}, size long, digest_a long, digest_b long, "
                                                                   "parities array<long>, signatures array<long>"), folder, "profiles")
    filled = profiles.where("size > 0 AND id IS NOT NULL")

    same = ["size", "digest_a", "digest_b"]
    first = filled.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = written(filled.select("id", *same).join(first, same).where("id <> first").select("id", "first"),
                     folder, "copies")

    marks = filled.select("id", F.explode("signatures").alias("signature"))
    shared = marks.groupBy("signature").count().where("count > 1").select("signature")
    sharing = written(likely_in(marks, "signature", shared).join(copies, "id", "left_anti"), folder, "sharing")
    groups = written(sharing.groupBy("signature").agg(F.count("*").alias("texts"), F.min("id").alias("head"))
                     .where("texts > 1"), folder, "groups")

    few = sharing.join(groups.where(F.col("texts") <= CROWD), "signature")
    spare = F.col("signature").bitwiseAND(1) == 1
    pairs = (few.select("signature", F.col("id").alias("a")).join(few.select("signature", F.col("id").alias("b")), "signature")
             .where("a < b").groupBy("a", "b").agg(F.count_if(spare).alias("spare"), F.count_if(~spare).alias("other"))
             .where(f"spare > {SPARE} OR other > 0").select("a", "b"))
    pairs = (likely_linked(pairs, filled, percent)
             .select(F.xxhash64("a", "b").alias("unit"), F.explode(F.array("a", "b")).alias("id")))

    # The texts of a crowded signature are compared with all that share such a signature with its smallest id.
    crowds = written(sharing.join(groups.where(F.col("texts") > CROWD), "signature").select("head", "id").distinct()
                     .join(profiles.select("id", "size"), "id"), folder, "crowds")
    blocks = crowds.groupBy("head").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS),
                                                   F.ceil(F.sum("size") / BLOCK_MEMBERS)).alias("blocks"))
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    crowded = (crowds.join(blocks, "head").select("head", "id", "blocks", block.alias("block"),
                                                  F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .where("blocks = 1 OR block <> other")
               .select(F.xxhash64("head", F.least("block", other), F.greatest("block", other)).alias("unit"), "id"))

    units = written(pairs.union(crowded), folder, "units")
    # The join with the units leaves out the few other sets; texts themselves aren't shuffled.
    sets = likely_in(texts, "id", units.select("id")).mapInArrow(_members(width), f"id {kind}, members array<long>")
    links = (units.join(sets, "id").repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(_comparer(percent), f"a {kind}, b {kind}").distinct())
    edges = written(links.union(copies.select("id", "first")), folder, "edges")
    final = connected_components(edges, f"{folder}/components").withColumnRenamed("node", "id")
    return (profiles.select("id", "size").join(final, "id", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
