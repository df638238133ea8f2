"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_label`` documents of each label (1 and 0).

    ``labels`` has ``doc_id`` and ``label``. The choice depends on the ids
    alone; of a document labelled both ways, label 1 counts. Documents without
    an id or a label are left out.
    """
    one = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = [one.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_label short rows
    return documents.select("doc_id", "text").join(sample, "doc_id")
