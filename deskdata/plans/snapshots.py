"""Jobs over landed JSON snapshot files: the validity gate, shredding, profiling and
the all-or-nothing load of the five warehouse tables from one ticket file and
one user file.
"""

from __future__ import annotations

import json
import logging
from collections import Counter

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.operators import shred
from deskdata.operators.publish import CheckFailed, key_violations, publish, require_unique_keys_all, write_version
from deskdata.operators.reuse import materialize
from deskdata.operators.versions import first_arrival, latest_version
from deskdata.schemas import TICKET_COLUMNS, WAREHOUSE_TABLES
from deskdata.sources import landed
from deskdata.sources.snapshots import parse_tickets, parse_users, snapshot_documents, validity_gate

log = logging.getLogger(__name__)


def snapshot_validity_gate(spark: SparkSession, root: str) -> DataFrame:
    """For every landed snapshot file: is it exactly one JSON array or object, and how many documents."""
    return validity_gate(landed.snapshot_files(spark, root))


def snapshot_ticket_shred(spark: SparkSession, root: str, on_error: str = "null") -> DataFrame:
    """Every document of every valid ticket file on the 28 typed ticket columns."""
    docs = snapshot_documents(landed.snapshot_files(spark, root), "tickets")
    return shred.shred_tickets(parse_tickets(docs, on_error), keep=("file_path", "pos"))


def snapshot_user_shred(spark: SparkSession, root: str, on_error: str = "null") -> DataFrame:
    """Every document of every valid user file on the eight typed user columns."""
    docs = snapshot_documents(landed.snapshot_files(spark, root), "users")
    return shred.shred_users(parse_users(docs, on_error), keep=("file_path", "pos"))


def snapshot_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where ticket documents in snapshot files differ from the landed feed, one row per differing column.

    A document is compared with the first delivery of the same ticket version.
    ``no_key`` marks documents without an id or update time, ``unknown`` those
    whose version never arrived; both name no column.
    """
    docs = materialize(snapshot_ticket_shred(spark, root))
    key = ["id", "updated_at"]
    feed = landed.ticket_versions(spark, root).join(docs.select(key).distinct(), key, "left_semi")
    feed = shred.shred_tickets(first_arrival(feed))
    both = docs.alias("d").join(feed.withColumn("found", F.lit(True)).alias("f"), [F.col(f"d.{k}") == F.col(f"f.{k}") for k in key], "left")

    def whole(issue: str) -> Column:
        return F.array(F.struct(F.lit(issue).alias("issue"), F.lit(None).cast("string").alias("column_name")))

    names = [c.name for c in TICKET_COLUMNS if c.name not in key]
    differing = F.array_compact(F.array(*[F.when(~F.col(f"d.{n}").eqNullSafe(F.col(f"f.{n}")), F.lit(n)) for n in names]))
    issues = (
        F.when(F.col("d.id").isNull() | F.col("d.updated_at").isNull(), whole("no_key"))
        .when(F.col("found").isNull(), whole("unknown"))
        .otherwise(F.transform(differing, lambda n: F.struct(F.lit("differs").alias("issue"), n.alias("column_name"))))
    )
    return both.select("file_path", "d.pos", "d.id", F.explode(issues).alias("i")).select("file_path", "pos", "id", "i.issue", "i.column_name")


def field_paths(document) -> set[str]:
    """Dotted path of every value in a document that is not itself an object."""
    found, objects = set(), [("", document)] if isinstance(document, dict) else []
    while objects:
        prefix, fields = objects.pop()
        for key, value in fields.items():
            if isinstance(value, dict):
                objects.append((f"{prefix}{key}.", value))
            else:
                found.add(prefix + key)
    return found


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per valid file: every flattened field path found in its documents and how many carry it.

    Each document is walked once, to any depth; a key whose value is an object
    is descended into, any other value (scalar, null, array) makes its path
    present. Tasks count per file before the shuffle.
    """
    docs = snapshot_documents(landed.snapshot_files(spark, root)).select("file_path", F.to_json("doc").alias("doc"))

    def count(batches):
        for batch in batches:
            times = Counter()
            for name, doc in zip(batch["file_path"].to_pylist(), batch["doc"].to_pylist(), strict=True):
                times.update((name, path) for path in field_paths(json.loads(doc)))
            files, paths = zip(*times, strict=True) if times else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(paths, pa.string()), pa.array(times.values(), pa.int64())],
                ["file_path", "column_path", "documents"],
            )

    counted = docs.mapInArrow(count, "file_path string, column_path string, documents long")
    return counted.groupBy("file_path", "column_path").agg(F.sum("documents").alias("documents"))


def _loadable_file(files: DataFrame, entity: str, parse) -> str | None:
    """The newest file of ``entity`` that passes the validity gate and holds documents, one per id."""
    of_entity = files.filter(F.col("entity") == entity)
    newest_first = of_entity.select("file_path", "landed_at").orderBy(F.desc("landed_at"), F.desc("file_path"))
    for row in newest_first.toLocalIterator():
        file = of_entity.filter(F.col("file_path") == row["file_path"])
        if validity_gate(file).first()["valid"]:
            ids = parse(snapshot_documents(file), "null").select("id")
            if not ids.isEmpty() and key_violations(ids, ["id"]).isEmpty():
                return row["file_path"]
        log.warning("%s cannot be loaded as it is: invalid JSON, no documents, or missing or repeated ids", row["file_path"])
    return None


def _newest_file(files: DataFrame, entity: str) -> str | None:
    row = (
        files.filter(F.col("entity") == entity)
        .orderBy(F.col("landed_at").desc(), F.col("file_path").desc())
        .select("file_path")
        .first()
    )
    return row[0] if row else None


def load_snapshots(
    spark: SparkSession,
    root: str,
    target: str,
    ticket_file: str | None = None,
    user_file: str | None = None,
    on_duplicate: str = "fail",
) -> DataFrame:
    """Validate a ticket and a user snapshot, then replace the five tables from them.

    Without a file name, the newest file that can be loaded is taken. Both
    files must pass the validity gate before anything is written. Under
    ``on_duplicate='fail'`` a repeated or NULL ticket or user id fails the
    load; under ``'latest'`` NULL ids are dropped and the document with the
    latest ``updated_at`` per id stays (earlier in the array on ties). The
    tables are written as one new version and published only when all
    succeed. Returns rows written per table.
    """
    files = landed.snapshot_files(spark, root)
    if on_duplicate == "fail":
        ticket_file = ticket_file or _loadable_file(files, "tickets", parse_tickets)
        user_file = user_file or _loadable_file(files, "users", parse_users)
    else:
        ticket_file = ticket_file or _newest_file(files, "tickets")
        user_file = user_file or _newest_file(files, "users")
    log.info("loading %s and %s", ticket_file, user_file)
    chosen = files.filter(F.col("file_path").isin(ticket_file, user_file))
    gate = validity_gate(chosen).collect()
    if len(gate) != 2 or not all(r["valid"] for r in gate):
        raise CheckFailed(f"snapshot validity gate failed: {[(r['file_path'], r['valid']) for r in gate]}")
    docs = snapshot_documents(chosen).persist(StorageLevel.MEMORY_AND_DISK)
    held = [docs]
    try:
        tickets = parse_tickets(docs.filter(F.col("file_path") == ticket_file), "fail")
        users = parse_users(docs.filter(F.col("file_path") == user_file), "fail")
        if on_duplicate == "latest":
            tickets = latest_version(tickets.filter(F.col("id").isNotNull()), order=("pos",))
            users = latest_version(users.filter(F.col("id").isNotNull()), order=("pos",))
        elif on_duplicate != "fail":
            raise ValueError("on_duplicate must be 'fail' or 'latest'")
        tickets = tickets.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(tickets)
        tables = shred.shred_all(tickets, users)
        require_unique_keys_all({"tickets": (tables["tickets"], "id"), "users": (tables["users"], "id")})
        base = write_version(tables, target)
        return publish(spark, target, base, WAREHOUSE_TABLES)
    finally:
        for h in held:
            h.unpersist()


def load_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the newest ticket and user snapshot files into a fresh warehouse; rows per table."""
    return load_snapshots(spark, root, fresh_dir(spark, "snapshot-load"))
