"""JSON on Spark's own parser: validity, typed extraction, key order, flattening.

Validity (RFC 8259, one array or object, nothing after it) is decided with
two strict ``from_json`` parses of the text wrapped as ``[text]`` and as
``{"v": text}``. The array wrap fails on anything after the value except a
``]``; the object wrap fails on a ``]``; so only text that is exactly one
value (plus white space) passes both. An object may repeat a key; the last
value counts.

Typed extraction reads documents as ``VARIANT``: a path that is missing,
JSON null, or an object or array where a scalar belongs gives NULL; numbers
sent as strings convert; text is cut to its column width in characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskdata.operators.joins import broadcast_if_small

# Strict parser options: standard JSON only.
STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
#: How records are written: nulls kept, times in UTC to the microsecond.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT}


def first_char(text: Column) -> Column:
    """The first character that is not JSON white space (empty when there is none)."""
    return F.regexp_extract(text, r"^[ \t\n\r]*([^ \t\n\r])", 1)


def is_json_document(text: Column) -> Column:
    """True when ``text`` is exactly one JSON array or object (white space around allowed)."""
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    as_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT)
    valid = first_char(text).isin("[", "{") & (F.size(as_array) == 1) & as_field["v"].isNotNull()
    return F.coalesce(valid, F.lit(False))


def json_document_count(text: Column) -> Column:
    """Elements of a valid JSON array (1 for a valid object); NULL when not valid JSON."""
    elements = F.when(first_char(text) == "[", F.size(F.from_json(text, "array<string>", STRICT))).otherwise(F.lit(1))
    return F.when(is_json_document(text), elements.cast("bigint"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as JSON does, wherever this session reads ``VARIANT`` values."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_documents(text: Column) -> Column:
    """The documents of valid JSON text as an array of ``VARIANT`` (a lone object is one)."""
    as_array = F.when(first_char(text) == "[", text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    return F.from_json(as_array, "array<variant>", STRICT)


def _scalar(v: Column, path: str) -> Column:
    """The variant at ``path``, or NULL when it is missing, null, an object or an array."""
    node = F.try_variant_get(v, f"$.{path}", "variant")
    kind = F.schema_of_variant(node)
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")) & ~F.is_variant_null(node), node)


def typed_field(v: Column, path: str, dtype: str, width: int | None = None, on_error: str = "fail") -> Column:
    """Read one scalar of a JSON document as ``dtype``.

    Conversion goes through the value's text, so ``"5"`` reads as 5 and 1.5
    is not silently truncated to 1. ``on_error='fail'`` fails the job on a
    value that cannot convert; ``'null'`` gives NULL instead.
    """
    node = _scalar(v, path)
    text = F.variant_get(node, "$", "string")
    if dtype == "string":
        out = text
    elif dtype == "timestamp":
        out = F.try_to_timestamp(text) if on_error == "null" else F.to_timestamp(text)
    else:
        out = text.try_cast(dtype) if on_error == "null" else text.cast(dtype)
    if width is not None:
        out = F.substring(out, 1, width)
    return out


def sorted_keys(col: Column, dtype: T.DataType) -> Column:
    """Rebuild structs (at any depth, inside arrays too) with fields in name order."""
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        inner = F.struct(*[sorted_keys(col[f.name], f.dataType).alias(f.name) for f in fields])
        return F.when(col.isNotNull(), inner)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StructType, T.ArrayType)):
        return F.transform(col, lambda x: sorted_keys(x, dtype.elementType))
    return col


def with_sorted_keys(df: DataFrame) -> DataFrame:
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    return df.select(*[sorted_keys(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in fields])


def flattened_paths(dtype: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct field; arrays are leaves."""
    out = []
    for f in dtype.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(flattened_paths(f.dataType, name + "."))
        else:
            out.append(name)
    return out


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf field, named by its path (arrays stay whole)."""
    cols = [F.col(".".join(f"`{p}`" for p in path.split("."))).alias(path.replace(".", sep)) for path in flattened_paths(df.schema)]
    return df.select(*cols)


def write_json_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write records as JSON Lines with keys sorted and explicit nulls to a new ``path``."""
    writer = (
        df.write.option("ignoreNullFields", "false")
        .option("timestampFormat", TIME_FORMAT)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_json_arrays(
    df: DataFrame, path: str, runs: DataFrame, order: tuple[str, str] = ("page_no", "pos"), pages_per_file: int = 10_000
) -> None:
    """Write one JSON array per run to a new ``path``, its records in ``order``, keys sorted, nulls kept.

    ``df`` has ``run_id``, the ``order`` columns, which are not written, and
    the fields of the records; ``runs`` names every run to write, and one
    without records becomes ``[]``. A run is one file,
    ``run_id=<id>/part=0/...``, with one record to a line. A run of more than
    ``pages_per_file`` pages is written as several parts in parallel; the
    first opens the array, the last closes it, and together, in order of
    ``part``, they are the text of one array. Nothing is gathered in memory.
    """
    page = order[0]
    doc = with_sorted_keys(df.drop("run_id", *order)).columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    record = F.struct(*[sorted_keys(F.col(f"`{c}`"), fields[c]).alias(c) for c in doc]).alias("record")
    run = F.coalesce(F.col("run_id").cast("string"), F.lit("")).alias("run_id")  # never null, so that writing keeps the order
    part = F.coalesce(F.floor(F.col(page) / F.lit(pages_per_file)), F.lit(0)).cast("bigint").alias("part")
    rows = df.select(run, part, *order, record)
    ends = rows.groupBy("run_id").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    # the few runs go to the records, which are shuffled once, and become text only when they are in order
    ends = broadcast_if_small(runs.select(run).distinct().join(ends, "run_id", "left"))
    empty = ends.filter(F.col("first").isNull()).withColumn("part", F.lit(0).cast("bigint"))
    rows = rows.join(ends, "run_id").unionByName(empty, allowMissingColumns=True)
    in_part = Window.partitionBy("run_id", "part").orderBy(*order)
    opens = (F.row_number().over(in_part) == 1) & (F.col("part") == F.col("first"))
    closes = F.lead(F.lit(1)).over(in_part).isNull() & (F.col("part") == F.col("last"))
    rows = rows.withColumns({"opens": opens, "closes": closes})
    line = F.when(F.col("record").isNull(), "[]").otherwise(
        F.concat(F.when(F.col("opens"), "[").otherwise(""), F.to_json("record", JSON_OPTIONS), F.when(F.col("closes"), "]").otherwise(","))
    )
    rows.select("run_id", "part", line.alias("value")).write.partitionBy("run_id", "part").text(path)
