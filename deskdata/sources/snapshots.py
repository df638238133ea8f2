"""Landed JSON snapshot files: validity, documents and typed parsing.

A snapshot file holds one JSON array of documents (or, for a single record,
one object). Files land as rows of a table (path, entity, landing time,
size, text). A file is one row and so one task; that is inherent to a
single JSON array, which cannot be split. Many files parallelise.

Documents are parsed into the same nested layout as the landed
``ticket_versions`` / ``user_records`` rows, so every shredding operator
works on either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskdata.functions.json import allow_repeated_keys, is_json_document, json_document_count, json_documents, typed_field
from deskdata.schemas import TICKET_FIELDS_DDL, USER_FIELDS_DDL


def spread_files(files: DataFrame) -> DataFrame:
    """Give whole-file parsing one task per file when the file table is in fewer splits than cores.

    A small table of large files is often a single split; parsing its files
    one after another in one task leaves the cluster idle. A table already
    in at least as many splits as cores is left alone (no shuffle).
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, "file_path")


def validity_gate(files: DataFrame) -> DataFrame:
    """Per file: whether its text is exactly one JSON array or object, and its documents."""
    files = spread_files(files)
    n = json_document_count(F.col("content"))
    return files.select(
        "file_path", "entity", n.isNotNull().alias("valid"), n.alias("elements")
    )


def snapshot_documents(files: DataFrame, entity: str | None = None) -> DataFrame:
    """One row per document of every valid file: file_path, landed_at, pos (0-based), doc (``VARIANT``)."""
    allow_repeated_keys(files.sparkSession)
    f = files if entity is None else files.filter(F.col("entity") == entity)
    valid = spread_files(f).filter(is_json_document(F.col("content")))
    return valid.select(
        "file_path", "landed_at", F.posexplode(json_documents(F.col("content"))).alias("pos", "doc")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{path}", "variant"))


def _typed(v: Column, dtype: T.DataType, path: str, on_error: str) -> Column:
    if isinstance(dtype, T.StructType):
        inner = F.struct(
            *[_typed(v, f.dataType, f"{path}.{f.name}", on_error).alias(f.name) for f in dtype.fields]
        )
        return F.when(_kind(v, path).startswith("OBJECT"), inner)
    if isinstance(dtype, T.ArrayType):
        arr = F.try_variant_get(v, f"$.{path}", f"array<{dtype.elementType.simpleString()}>")
        return F.when(_kind(v, path).startswith("ARRAY"), arr)
    return typed_field(v, path, dtype.simpleString(), on_error=on_error)


def parse_documents(docs: DataFrame, ddl: str, on_error: str = "fail", keep=("file_path", "pos")) -> DataFrame:
    """Typed columns from each document, as declared by ``ddl``.

    Keys match exactly (an ``ID`` key is not ``id``); unknown keys are ignored.
    A document that is not an object has no keys.
    """
    schema = T._parse_datatype_string(ddl)
    return docs.select(
        *keep, *[_typed(F.col("doc"), f.dataType, f.name, on_error).alias(f.name) for f in schema.fields]
    )


def parse_tickets(docs: DataFrame, on_error: str = "fail", keep=("file_path", "pos")) -> DataFrame:
    return parse_documents(docs, TICKET_FIELDS_DDL, on_error, keep)


def parse_users(docs: DataFrame, on_error: str = "fail", keep=("file_path", "pos")) -> DataFrame:
    return parse_documents(docs, USER_FIELDS_DDL, on_error, keep)


def json_array_scan(spark, path: str, schema: str, lines: bool = False) -> DataFrame:
    """Read snapshot files from storage: one row per array element, with a declared schema.

    A file holding one JSON array is read whole (``multiLine``), which makes
    it one task; JSON Lines (``lines=True``, as ``write_json_snapshot``
    produces) splits across tasks.
    """
    reader = spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    if not lines:
        reader = reader.option("multiLine", True)
    return reader.json(path)


# --------------------------------------------------------------------------- arrays of export runs


def read_json_arrays(spark, path: str) -> DataFrame:
    """The records of run arrays as ``write_json_arrays`` wrote them: ``run_id, place, doc, opens, closes``.

    ``doc`` is a record's text, ``place`` its order in the run, and ``opens``
    and ``closes`` tell whether the array's brackets stand with it. As every
    record is a line, files of any size are read by many tasks. An empty
    array is one row with an empty ``doc``.
    """
    lines = spark.read.schema("value string, run_id string, part bigint").option("lineSep", "\n").text(path)
    place = F.struct("part", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    opens, empty = F.col("value").startswith("["), F.col("value") == "[]"
    doc = F.when(empty, "").otherwise(F.expr("substring(value, if(startswith(value, '['), 2, 1), length(value) - if(startswith(value, '['), 2, 1))"))
    closes = F.col("value").endswith("]")
    ends = closes | F.col("value").endswith(",")
    return lines.select(
        "run_id", place.alias("place"), F.when(ends, doc).otherwise(F.col("value")).alias("doc"), opens.alias("opens"), closes.alias("closes"),
        ends.alias("ended"),
    )


def array_gate(records: DataFrame) -> DataFrame:
    """Per run: whether its records form exactly one JSON array of objects, and how many there are."""
    whole = F.col("ended") & (is_json_document(F.col("doc")) & F.col("doc").startswith("{") | (F.col("doc") == ""))
    judged = records.select("run_id", "place", "opens", "closes", whole.alias("whole"), (F.col("doc") != "").alias("held"))
    per_run = judged.groupBy("run_id").agg(
        F.count("*").alias("lines"),
        F.count_if("held").alias("documents"),
        F.bool_and("whole").alias("whole"),
        (F.count_if("opens") == 1).alias("one_start"),
        (F.count_if("closes") == 1).alias("one_end"),
        F.min_by("opens", "place").alias("first_opens"),
        F.max_by("closes", "place").alias("last_closes"),
    )
    lone = (F.col("documents") == F.col("lines")) | (F.col("lines") == 1)  # an empty record only as an empty array
    return per_run.select(
        "run_id", (F.col("whole") & F.col("one_start") & F.col("one_end") & F.col("first_opens") & F.col("last_closes") & lone).alias("valid"), "documents"
    )


def typed_records(records: DataFrame, ddl: str) -> DataFrame:
    """``run_id``, ``place`` and the fields declared by ``ddl``; a value of another type fails the job."""
    options = {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
    return records.filter("doc <> ''").select("run_id", "place", F.from_json("doc", ddl, options).alias("d")).select("run_id", "place", "d.*")
