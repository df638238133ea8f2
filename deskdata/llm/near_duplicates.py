"""N-gram Jaccard join: documents linked by shared word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
``similarity``. A set of n shingles can lose at most n - ceil(similarity * n)
of them, so in *any* global order of all shingles two linked sets share one
among the first n - ceil(similarity * n) + 1 (their prefix). The join filters by
several such orders, one after the other:

1. Documents with equal sets are one candidate, so copies cost nothing more.
2. In the first order shingles that only one set has come first. A set whose
   whole prefix consists of them, as most do, links with nothing. That takes
   a count of each set's shared shingles, no more.
3. Further orders put the most shared shingles last, the others by different
   hashes. Of the sets that share a prefix shingle, those whose profiles lie
   too far apart to link are told apart; the rest are joined to classes, and
   each order splits the classes of the one before.
4. What still shares a class is verified by exact intersection, in blocks of
   bounded size, each returning only edges of its spanning forest.

A profile counts a set's shingles by a few bits of their hash. Two profiles
differ by no more than the sets do, so no link is lost. Without them, chance
finds of common phrases would chain most sets of a large table to one class.

The orders decide how much is verified, never what is found. Sets are compared
by 64-bit shingle hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.llm.text import mix, shingle_sets, slices, words
from deskdata.operators.graph import connected_components

#: How many of the most shared shingles the orders know. They only make filters sharper.
COMMON = 1 << 16
#: Shingles whose owners one task counts.
RANGE_SHINGLES = 2_000_000
#: Shingles in a block of sets that one task compares.
BLOCK_SHINGLES = 400_000
#: Pairs of sets whose shared shingles are counted at once.
STRIP_PAIRS = 4_000_000
#: Counts in a profile (a power of two).
PROFILE = 512
#: Sets that share a prefix shingle and are told apart by profiles; more of them form one candidate class.
PROFILED = 1000


def _stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts lineage and tells Spark its size."""
    path = f"{fresh_dir(df.sparkSession, 'shingle-join')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set (0 for an empty one)."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _prefixes(
    shingles: np.ndarray, first: np.ndarray, similarity: float, order: int, common: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set in the given order, and how many each set has."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1, 0)
    keys = mix(shingles + np.uint64(order)) >> np.uint64(24)
    known, times = common
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        keys += np.where(known[at] == shingles, times[at], np.uint64(0)) << np.uint64(40)
    out = []
    for a, b, n in zip(first[:-1], first[1:], counts, strict=True):
        out.append(a + (np.argpartition(keys[a:b], n - 1)[:n] if n < b - a else np.arange(b - a)))
    return shingles[np.concatenate(out).astype(np.int64)] if out else shingles[:0], counts


def _described(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, set_id, n_shingles`` of every document."""

    def describe(batches):
        for batch in slices(batches):
            shingles, first = shingle_sets(words(batch["text"]), width)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(_set_ids(shingles, first)), pa.array(np.diff(first))], ["doc_id", "set_id", "n_shingles"]
            )

    return documents.mapInArrow(describe, "doc_id long, set_id long, n_shingles long")


def _shared_counts(documents: DataFrame, width: int, ranges: int) -> DataFrame:
    """``set_id, shared``: how many of a set's shingles another set has too (a few more, by 32-bit hashes).

    Shingles are dealt out by ranges of their hash, packed per slice of documents; a set travels once per task.
    """

    def deal(batches):
        seen: set[int] = set()
        for batch in slices(batches, size=4 << 20):
            parts = [shingle_sets(words(part["text"]), width) for part in slices([batch])]
            ids = np.concatenate([_set_ids(*part) for part in parts])
            sizes = np.concatenate([np.diff(first) for _, first in parts])
            new = np.array([i not in seen and not seen.add(i) for i in ids.tolist()], bool) & (sizes > 0)
            shingles = np.concatenate([shingles for shingles, _ in parts])[np.repeat(new, sizes)]
            owner = np.repeat(np.arange(new.sum()), sizes[new])
            part = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            counts = np.bincount(part * new.sum() + owner, minlength=ranges * new.sum()).reshape(ranges, -1)
            short = shingles[np.argsort(part, kind="stable")].astype(np.uint32)
            ends = np.cumsum(counts.sum(1))
            rows = [
                (r, ids[new][counts[r] > 0].tobytes(), counts[r][counts[r] > 0].astype(np.uint32).tobytes(), short[a:b].tobytes())
                for r, (a, b) in enumerate(zip(ends - counts.sum(1), ends, strict=True))
            ]
            yield pa.RecordBatch.from_pylist([dict(zip(("range", "ids", "sizes", "shingles"), row, strict=True)) for row in rows], schema)

    def count(table: pa.Table) -> pa.Table:
        ids, sizes, shingles = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("ids", np.int64), ("sizes", np.uint32), ("shingles", np.uint32))
        )
        once = np.zeros(len(ids), bool)
        once[np.unique(ids, return_index=True)[1]] = True  # copies of a set are one
        shingles = shingles[np.repeat(once, sizes)]
        ids, sizes = ids[once], sizes[once].astype(np.int64)
        ordered = np.sort(shingles)
        known = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        hit = known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles if len(known) else np.zeros(len(shingles), bool)
        shared = np.bincount(np.repeat(np.arange(len(ids)), sizes), hit, len(ids)).astype(np.int64)
        ids, shared = ids[shared > 0], shared[shared > 0]
        bucket = (ids.view(np.uint64) % np.uint64(ranges)).astype(np.int32)
        buckets = [(b, np.flatnonzero(bucket == b)) for b in np.unique(bucket)]
        return pa.table({
            "bucket": pa.array([b for b, _ in buckets], pa.int32()),
            "ids": pa.array([ids[at].tobytes() for _, at in buckets], pa.binary()),
            "counts": pa.array([shared[at].tobytes() for _, at in buckets], pa.binary()),
        })

    def add(table: pa.Table) -> pa.Table:
        ids, counts = (np.frombuffer(b"".join(table[name].to_pylist()), np.int64) for name in ("ids", "counts"))
        own, index = np.unique(ids, return_inverse=True)
        return pa.table({"set_id": own, "shared": np.bincount(index, counts, len(own)).astype(np.int64)})

    schema = pa.schema([("range", pa.int32()), ("ids", pa.binary()), ("sizes", pa.binary()), ("shingles", pa.binary())])
    dealt = documents.select("text").mapInArrow(deal, "range int, ids binary, sizes binary, shingles binary")
    counted = dealt.groupBy("range").applyInArrow(count, "bucket int, ids binary, counts binary")
    return counted.groupBy("bucket").applyInArrow(add, "set_id long, shared long")


def _common(kept: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ``COMMON`` most shared shingles, sorted, with the logarithm of how many sets have them."""
    counts = kept.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("times"))
    top = counts.filter("times > 1").orderBy(F.desc("times"), "shingle").limit(COMMON).toArrow()
    known = top["shingle"].to_numpy().view(np.uint64)
    at = np.argsort(known)
    return known[at], (8 * np.log2(top["times"].to_numpy()[at])).astype(np.uint64)


def _profiles(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall into each of ``PROFILE`` bins (255: that many or more)."""
    out = np.empty((len(first) - 1, PROFILE), np.uint8)
    bins = (shingles & np.uint64(PROFILE - 1)).astype(np.int64)
    for row, a, b in zip(out, first[:-1], first[1:], strict=True):
        row[:] = np.minimum(np.bincount(bins[a:b], minlength=PROFILE), 255)
    return out


def told_apart(group: np.ndarray, sizes: np.ndarray, profiles: np.ndarray, similarity: float) -> np.ndarray:
    """For each set, the position of one in its group that it may be linked with, directly or not.

    ``group`` is sorted. Linked sets a and b differ by at most slack * (a + b) shingles. So with every set
    as an interval of that reach around its distance from one set of the group, no link crosses a gap.
    """
    slack = (1 - similarity) / (1 + similarity)
    label, rest = np.arange(len(group)), np.arange(len(group))
    while len(rest):
        new = np.diff(group[rest], prepend=group[rest[0]] - 1) != 0
        turn = np.cumsum(new) - 1
        pivot = rest[new][turn]
        apart = np.empty(len(rest))
        for a in range(0, len(rest), 4096):
            some = slice(a, a + 4096)
            apart[some] = np.abs(profiles[rest[some]].astype(np.int16) - profiles[pivot[some]]).sum(1)
        reach = slack * sizes[rest] + 1e-6
        far = 4.0 * (apart.max() + reach.max() + 1)  # keeps the groups' intervals apart
        low, high = apart - reach + turn * far, apart + reach + turn * far
        order = np.argsort(low, kind="stable")
        gap = np.concatenate([[False], low[order][1:] > np.maximum.accumulate(high[order])[:-1]])
        part = np.cumsum(gap)
        near = np.empty(len(rest), bool)
        near[order] = part == part[np.searchsorted(turn[order], turn[order])]
        label[rest[near]] = pivot[near]
        rest = rest[~near]
    return label


def _candidates(entries: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """``node, component``: classes of sets that share prefix shingles and may be linked by their profiles.

    ``entries``: key columns, then set_id. Keys with the same sets count once.
    """
    keys = [c for c in entries.columns if c != "set_id"]
    shared = entries.groupBy(*keys).agg(F.sort_array(F.collect_list("set_id")).alias("sets")).filter(F.size("sets") > 1)
    shared = _stored(shared.select("sets").distinct())
    many = shared.filter(F.size("sets") > PROFILED).select(F.explode("sets").alias("src"), F.col("sets")[0].alias("dst"))
    few = shared.filter(F.size("sets") <= PROFILED).select(F.xxhash64("sets").alias("group"), F.explode("sets").alias("set_id"))
    dealt = few.join(profiles, "set_id").repartition("group").sortWithinPartitions("group")

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            group = table["group"].to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            yield from edges(table.slice(0, whole))
            held = table.slice(whole)
        if held is not None:
            yield from edges(held)

    def edges(table: pa.Table):
        if table.num_rows:
            ids = table["set_id"].to_numpy()
            counts = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE)
            label = told_apart(table["group"].to_numpy(), table["size"].to_numpy(), counts, similarity)
            use = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(ids[use]), pa.array(ids[label[use]])], ["src", "dst"])

    near = dealt.select("group", "set_id", "size", "profile").mapInArrow(compare, "src long, dst long")
    return connected_components(near.unionByName(many))


def linked(sizes: np.ndarray, shingles: np.ndarray, similarity: float) -> np.ndarray:
    """For each of several sets (one after the other in ``shingles``), the first set that links lead to."""
    n = len(sizes)
    owners = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    new = np.diff(shingles, prepend=~shingles[:1]) != 0
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], np.cumsum(new[shared]) - 1
    label = np.arange(n)
    strip = max(1, STRIP_PAIRS // n)
    for a in range(0, n, strip):  # these rows against themselves and all later sets
        if not label.any():  # all are linked already
            break
        rows, rest = min(strip, n - a), n - a
        held_here = np.zeros(int(column[-1]) + 1 if len(column) else 0, bool)
        held_here[column[(owners >= a) & (owners < a + rows)]] = True
        use = held_here[column] & (owners >= a)
        of, place = owners[use] - a, (np.cumsum(held_here) - 1)[column[use]]
        common = np.zeros((rows, rest), np.float32)
        step = max(1, STRIP_PAIRS // rest)
        for start in range(0, int(held_here.sum()), step):
            low, high = np.searchsorted(place, [start, start + step])
            held = np.zeros((rest, int(place[high - 1]) - start + 1), np.float32)
            held[of[low:high], place[low:high] - start] = 1
            common += held[:rows] @ held.T
        union = sizes[a : a + rows, None] + sizes[None, a:] - common
        near = common >= similarity * union - 1e-6
        near[np.arange(rows), np.arange(rows)] = True
        for row in near:
            met = label[a:][row]
            if met.max() > met.min():
                label[np.isin(label, met)] = met.min()
    return label


def near_duplicates(documents: DataFrame, width: int = 5, similarity: float = 0.8, orders: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document itself included. Texts that are null, empty or without words have
    no shingles and link with nothing. Rows that repeat a ``doc_id`` are
    returned each; a row whose ``doc_id`` is null belongs with texts of equal
    shingles only, and never names a component.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sets = _stored(_described(texts, width))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = _shared_counts(texts, width, -(-total // RANGE_SHINGLES) or 1)
    linkable = sets.join(shared, "set_id").filter(F.col("shared") >= similarity * F.col("n_shingles") - 1e-9)
    chosen = _stored(linkable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())

    def whole_sets(batches):
        for batch in slices(batches):
            shingles, first = shingle_sets(words(batch["text"]), width)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            profiles = pa.array([row.tobytes() for row in _profiles(shingles, first)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, first)), lists, profiles], ["set_id", "shingles", "profile"])

    kept = texts.join(chosen, "doc_id", "left_semi").select("text")
    kept = kept.mapInArrow(whole_sets, "set_id long, shingles array<long>, profile binary")
    kept = kept.withColumn("size", F.size("shingles")).filter("size > 0")
    kept = _stored(kept.dropDuplicates(["set_id"]))
    common = documents.sparkSession.sparkContext.broadcast(_common(kept))
    classes = kept.select("set_id", F.lit(0).cast("long").alias("class"))

    for order in range(1, orders):

        def prefixes(batches, order=order):
            for batch in batches:
                lists = batch["shingles"]
                shingles = lists.flatten().to_numpy().view(np.uint64)
                first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                prefix, counts = _prefixes(shingles, first, similarity, order, common.value)
                of = pa.array(np.repeat(np.arange(len(counts)), counts))
                yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64)), batch["set_id"].take(of)], ["shingle", "set_id"])

        entries = kept.select("set_id", "shingles").mapInArrow(prefixes, "shingle long, set_id long").join(classes, "set_id")
        found = _candidates(entries.select("class", "shingle", "set_id"), kept.select("set_id", "size", "profile"), similarity)
        classes = _stored(found.select(F.col("node").alias("set_id"), F.col("component").alias("class")))

    links = _verified(kept, classes, similarity)
    components = connected_components(links)
    named = sets.join(components, sets["set_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("_set")
    )
    smallest = named.filter("n_shingles > 0").groupBy("_set").agg(F.min("doc_id").alias("_least"))
    return named.join(smallest, "_set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _verified(kept: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Edges (src, dst) of a spanning forest of the exact links within each class.

    A class too large for one block is cut into several, and every two blocks meet in one group.
    Shingles are only ever dealt out by set or by block, never by a whole class.
    """
    sizes = kept.select("set_id", "size").join(classes, "set_id")
    totals = sizes.groupBy("class").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = kept.drop("profile").join(classes.join(totals, "class"), "set_id").withColumn("own", F.pmod(F.hash("set_id"), F.col("blocks")))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own"))))
    dealt = dealt.withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = pa.concat_arrays(table["shingles"].chunks)
        ids = table["set_id"].to_numpy()
        label = linked(lists.value_lengths().to_numpy(), lists.flatten().to_numpy(), similarity)
        return pa.table({"src": ids, "dst": ids[label]})

    groups = dealt.select("class", "low", "high", "set_id", "shingles").groupBy("class", "low", "high")
    return groups.applyInArrow(compare, "src long, dst long").filter("src <> dst")
