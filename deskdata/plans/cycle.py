"""The scheduled refresh as one job: landed responses to JSON files to warehouse tables.

The first half exports every landed run, and the groups, to JSON files. The
second half reads nothing but those files. All of them must pass the validity
gate before a table is written; then the newest document of every ticket, user
and group is stored, the six tables are written as one new version, and that
is published by a single write. A failure anywhere leaves the previous load
current. Versions that a later load replaced stay on storage until whoever
owns it removes them.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import DEFAULT_START_TIME, ensure_utc, fresh_dir
from deskdata.functions.json import write_json_arrays
from deskdata.operators import shred
from deskdata.operators.publish import CheckFailed, new_version, publish, require_unique_keys_all, write_version
from deskdata.operators.versions import latest_version
from deskdata.plans.export import exporting_runs, run_export
from deskdata.schemas import LANDED, TICKET_FIELDS_DDL, USER_FIELDS_DDL, WAREHOUSE_TABLES
from deskdata.sources import landed
from deskdata.sources.snapshots import array_gate, read_json_arrays, typed_records

log = logging.getLogger(__name__)

DOCUMENTS = {"tickets": TICKET_FIELDS_DDL, "users": USER_FIELDS_DDL, "groups": LANDED["ticket_groups"]}
TABLES = (*WAREHOUSE_TABLES, "groups")
#: The one run of the groups, which are exported whole.
ALL_GROUPS = "all"


def export_files(spark: SparkSession, root: str, files: str, start_time: int = DEFAULT_START_TIME) -> None:
    """Write every run's tickets and users, and all groups, as JSON arrays under ``files``."""
    run_export(spark, root, files, start_time)
    groups = landed.ticket_groups(spark, root).select(F.lit(ALL_GROUPS).alias("run_id"), F.lit(0).alias("page_no"), F.col("id").alias("pos"), "*")
    write_json_arrays(groups, f"{files}/groups", spark.createDataFrame([(ALL_GROUPS,)], "run_id string"))


def load_files(spark: SparkSession, files: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Replace the six tables under ``target`` from the JSON files under ``files``.

    Every file must be valid, and hold as many records as the export's report
    says. Returns two small tables: per entity and run, its ``documents`` and how
    many of them are ``stored``; and the rows written per table.
    """
    ensure_utc(spark)
    records = {entity: read_json_arrays(spark, f"{files}/{entity}") for entity in DOCUMENTS}
    gates = [array_gate(r).withColumn("entity", F.lit(entity)) for entity, r in records.items()]
    version = new_version()
    write_version({"files": reduce(DataFrame.unionByName, gates)}, target, version)
    gate = spark.read.parquet(f"{target}/v={version}/files")
    broken = gate.filter(~F.col("valid")).limit(5).collect()
    if broken:
        raise CheckFailed(f"not one JSON array each: {[(r['entity'], r['run_id']) for r in broken]}")
    listed = spark.read.parquet(f"{files}/report").select("entity", "run_id", F.coalesce("records", F.lit(0)).alias("records"))
    short = listed.join(gate, ["entity", "run_id"], "left").filter(F.col("records") != F.coalesce("documents", F.lit(0))).limit(5).collect()
    if short:
        raise CheckFailed(f"files without all records of their run: {[(r['entity'], r['run_id']) for r in short]}")

    newest = {f"{entity}_state": latest_version(typed_records(r, DOCUMENTS[entity]), order=("run_id", "place")) for entity, r in records.items()}
    base = write_version(newest, target, version)
    state = {entity: spark.read.parquet(f"{base}/{entity}_state") for entity in DOCUMENTS}
    tables = shred.shred_all(state["tickets"], state["users"]) | {"groups": shred.shred_groups(state["groups"])}
    require_unique_keys_all({name: (tables[name], "id") for name in ("tickets", "users", "groups")})
    write_version(tables, target, version)
    counts = publish(spark, target, base, TABLES)

    stored = [s.groupBy("run_id").agg(F.count("*").alias("stored")).withColumn("entity", F.lit(entity)) for entity, s in state.items()]
    runs = gate.join(reduce(DataFrame.unionByName, stored), ["entity", "run_id"], "left")
    return runs.select("entity", "run_id", "documents", F.coalesce("stored", F.lit(0)).alias("stored")), counts


def run_cycle(spark: SparkSession, root: str, files: str, target: str, start_time: int = DEFAULT_START_TIME) -> DataFrame:
    """Export to ``files``, load them into ``target``, and report every landed run.

    One row per entity and run: ``outcome`` (loaded, or skipped where a run
    yields no snapshot), ``documents`` in its file and how many of them are
    ``stored`` after the load. The groups are one row without a run.
    """
    export_files(spark, root, files, start_time)
    runs, counts = load_files(spark, files, target)
    log.info("rows written: %s", {r["table_name"]: r["rows"] for r in counts.collect()})
    pages = landed.landed_pages(spark, root)
    every = pages.filter(F.col("entity").isin("tickets", "users")).select("entity", "run_id").distinct()
    loaded = [exporting_runs(pages, e).select(F.lit(e).alias("entity"), "run_id", F.lit(True).alias("loaded")) for e in ("tickets", "users")]
    found = every.join(loaded[0].unionByName(loaded[1]), ["entity", "run_id"], "left").join(runs, ["entity", "run_id"], "left")
    groups = runs.filter(F.col("entity") == "groups").select("entity", F.lit(None).cast("string").alias("run_id"), F.lit(True).alias("loaded"), "documents", "stored")
    return found.unionByName(groups).select(
        "entity", "run_id", F.when(F.col("loaded"), "loaded").otherwise("skipped").alias("outcome"),
        F.coalesce("documents", F.lit(0)).alias("documents"), F.coalesce("stored", F.lit(0)).alias("stored"),
    )


def refresh_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole refresh into fresh folders; what each landed run contributed."""
    work = fresh_dir(spark, "cycle")
    return run_cycle(spark, root, f"{work}/files", f"{work}/warehouse")
