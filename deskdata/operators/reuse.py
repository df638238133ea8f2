"""Materialising an intermediate result that several measures read.

Spark does not share work between branches whose pruned columns differ, so
a job that derives three measures from the current tickets would otherwise
scan and deduplicate the raw feed three times. ``materialize`` writes the
(narrow) intermediate once as a reliable checkpoint in the shared
checkpoint folder; the branches then read that, and the lineage is cut so a
lost executor recomputes nothing upstream of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskdata.config import shared_root


def materialize(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
