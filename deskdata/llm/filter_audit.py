"""How filters interact: what each step of every filter order removes, and what it costs.

Every row fails some subset of the filters. Counted by part and subset, all
rows of a part fit into a decision diagram with one level per filter, whose
branches carry the counts of the rows that take them. The path on which every
filter passes says what a filter order removes step by step. Swapping two
neighbouring levels gives the diagram of a neighbouring order, and a chain of
such swaps visits all orders, so rows are counted once, not once per order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskdata.llm.text import buffers, mix, slices, span_hashes, words
from deskdata.operators.reuse import materialize

#: The document filters of ``document_failures``; a text of no words has no share of distinct ones.
FILTERS = {
    "A": "under 100 words",
    "B": "under 80% distinct words",
    "C": "over 10% capital letters A-Z",
    "D": "holds one of #$%&*|",
    "E": "identical to the text of a smaller doc_id",
}
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_SIGN = np.isin(np.arange(256), [ord(c) for c in "#$%&*|"])


class Diagram:
    """Counts of rows by the filters they fail, as a diagram that can change the order of its levels.

    A node is a number; ``branches`` holds its (passing, failing) nodes and
    ``weights`` its counts. Equal nodes are one. Node 0 stands for no rows.
    """

    def __init__(self, filters: int, masks: np.ndarray, counts: np.ndarray):
        """``masks``: bit i of each is set where filter i fails; ``counts``: a row of counts for each mask."""
        self.branches: list[tuple[int, int]] = [(0, 0)]
        self.weights = [np.zeros(counts.shape[1], np.int64)]
        self.known: dict = {}
        self.order = list(range(filters))
        self.root = self._built(masks, counts, 0)

    def _node(self, passing: int, failing: int) -> int:
        if not passing and not failing:
            return 0
        return self._stored((passing, failing), self.weights[passing] + self.weights[failing])

    def _stored(self, branches: tuple[int, int], weight: np.ndarray) -> int:
        key = (branches, weight.tobytes())
        if key not in self.known:
            self.known[key] = len(self.branches)
            self.branches.append(branches)
            self.weights.append(weight)
        return self.known[key]

    def _built(self, masks: np.ndarray, counts: np.ndarray, level: int) -> int:
        if not len(masks):
            return 0
        if level == len(self.order):
            return self._stored((0, 0), counts.sum(0))
        fails = (masks >> level & 1).astype(bool)
        return self._node(self._built(masks[~fails], counts[~fails], level + 1), self._built(masks[fails], counts[fails], level + 1))

    def swap(self, level: int) -> None:
        """Exchange the filters of this level and the next."""
        done: dict[int, int] = {0: 0}

        def swapped(node: int, above: int) -> int:
            if node not in done:
                passing, failing = self.branches[node]
                if above:
                    done[node] = self._node(swapped(passing, above - 1), swapped(failing, above - 1))
                else:
                    (a, b), (c, d) = self.branches[passing], self.branches[failing]
                    done[node] = self._node(self._node(a, c), self._node(b, d))
            return done[node]

        self.root = swapped(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def orders(self) -> Iterator[list[int]]:
        """Put the levels into every possible order, one swap after the other."""

        def moves(n: int) -> Iterator[int]:
            """The last level walks through the others, up and down in turn, between their own moves."""
            if n < 2:
                return
            down = True
            for other in [*moves(n - 1), None]:
                yield from range(n - 2, -1, -1) if down else range(n - 1)
                if other is not None:
                    yield other + 1 if down else other
                down = not down

        yield self.order
        for level in moves(len(self.order)):
            self.swap(level)
            yield self.order

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Along the path on which all pass: the filter, the counts it keeps, the counts it removes."""
        node = self.root
        for of in self.order:
            passing, failing = self.branches[node]
            yield of, self.weights[passing], self.weights[failing]
            node = passing


def _audited(masks: np.ndarray, counts: np.ndarray, letters: str) -> dict[str, list]:
    n = len(letters)
    rows = []
    diagram = Diagram(n, masks, counts)
    fails, alone, total = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for order in diagram.orders():
        name = "".join(letters[f] for f in order)
        for step, (of, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((name, step, of, kept[0], *removed))
            total[of] += removed[0]
            if step == 1:
                fails[of] = removed[0]
            if step == n:
                alone[of] = removed[0]
    name, step, of, kept, removed, *lost = zip(*rows, strict=True)
    of, removed = np.array(of), np.array(removed)
    return {
        "filter_order": name, "step": step, "kept": kept, "removed": removed, "redundant": fails[of] - removed,
        "unique_fails": alone[of], "lost": lost, "shapley": total[of],
    }


def audit_filters(counts: DataFrame, letters: str, outcomes: list[str]) -> DataFrame:
    """One row per part, filter order and step, with what the filter there keeps, removes and loses.

    ``counts`` has ``part``, ``mask`` (bit i is set where filter ``letters[i]``
    fails), ``n`` (rows) and one column for each of ``outcomes`` (rows of that
    kind). Rows of the same part and mask add up; a null part is the part "",
    null counts are 0. The result has ``part``, ``filter_order``, ``step`` and,
    as numbers of rows, ``kept`` after this step, ``removed`` by it,
    ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing no other filter), ``shapley`` (removed by the filter, summed over
    all orders) and ``<outcome>_lost`` for what it removes of each kind. The
    work grows with the factorial of the number of filters.
    """
    if len(set(letters)) != len(letters) or not 0 < len(letters) < 9:
        raise ValueError("letters must name one to eight different filters")
    kinds = [f"{name}_lost" for name in outcomes]
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{c} long" for c in ["kept", "removed", "redundant", "unique_fails", *kinds, "shapley"]
    )
    small = counts.groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["n", *outcomes])
    )

    def audit(table: pa.Table) -> pa.Table:
        found = _audited(table["mask"].to_numpy(), np.stack([table[c].to_numpy() for c in ["n", *outcomes]], 1), letters)
        found |= dict(zip(kinds, found.pop("lost"), strict=True))
        size = len(found["step"])
        columns = {"part": table["part"].slice(0, 1).to_pylist() * size} | found
        return pa.table({name: pa.array(columns[name], pa.int32() if name == "step" else None) for name in names})

    names = [part.split()[0] for part in schema.split(", ")]
    # a part has one row per mask here, 2 ** len(letters) at most
    return small.filter("n > 0").groupBy("part").applyInArrow(audit, schema)


def _measured(batches, keep: list[str]):
    """``keep`` columns and a mask of the failures A to D of each text."""
    for batch in slices(batches):
        found = words(batch["text"])
        data, offsets = buffers(batch["text"])
        count = np.diff(found.first)
        owner = np.repeat(np.arange(batch.num_rows), count)
        # a word counts where it first stands in its text; words are told apart by hash, capitals included
        own = mix(span_hashes(found.data, found.starts, found.ends) + owner.astype(np.uint64))
        _, first = np.unique(own, return_index=True)
        distinct = np.bincount(owner[first], minlength=batch.num_rows)
        capitals, signs, points = (
            np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) for flags in (_CAPITAL[data], _SIGN[data], data & 192 != 128)
        )
        mask = (count < 100) | (100 * distinct < 80 * count) << 1 | (100 * capitals > 10 * points) << 2 | (signs > 0) << 3
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(mask.astype(np.int32))], [*keep, "mask"])


def document_failures(documents: DataFrame, part: Column, labels: DataFrame, outcomes: dict[str, Column]) -> DataFrame:
    """Counts of documents by part and by which of ``FILTERS`` they fail, for ``audit_filters``.

    ``documents`` has ``doc_id`` and ``text`` (null: empty), ``part`` is an
    expression over its columns, ``labels`` has ``doc_id``, and ``outcomes``
    are conditions on its rows; a document is of a kind if any of its labels
    says so. Of rows with the same text, the one with the smallest ``doc_id``
    passes filter E; one of several rows with that id does, and a null id
    counts as the largest.
    """
    judged = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(c.cast("int")), F.lit(0)).alias(name) for name, c in outcomes.items()))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    given = documents.select("doc_id", part.cast("string").alias("part"), digest.alias("digest"), "text")
    keep = ["doc_id", "part", "digest"]
    schema = given.select(keep).withColumn("mask", F.lit(0)).schema
    measured = given.mapInArrow(lambda batches: _measured(batches, keep), schema).join(judged, "doc_id", "left")
    measured = materialize(measured.fillna(0, list(outcomes)))
    kinds = ["part", "mask", *outcomes]
    # every document as if it failed E, then one of each text moved to those that pass
    first = measured.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *kinds)).alias("first"))
    passing = first.select("first.*").groupBy(*kinds).agg(F.count("*").alias("n"))
    failing = measured.groupBy(*kinds).agg(F.count("*").alias("n"))
    bit = F.lit(1 << list(FILTERS).index("E"))
    moved = failing.withColumn("mask", F.col("mask") + bit).unionByName(passing).unionByName(
        passing.select("part", (F.col("mask") + bit).alias("mask"), *outcomes, (-F.col("n")).alias("n"))
    )
    return moved.select("part", "mask", "n", *((F.col(c) * F.col("n")).alias(c) for c in outcomes))
