"""Shredding ticket and user documents into the five warehouse tables.

Input is a DataFrame of typed documents (the landed ``ticket_versions`` rows,
or JSON snapshots parsed by ``sources.snapshots``). Each table is a single
projection over it, so the five tables need no shuffle and a shared input
can be cached once and projected five times:

* ``tickets``: 28 top-level columns;
* ``ticket_metrics``: 27 columns read from ``metric_set`` (all NULL, the
  ticket id included, when a ticket has none);
* ``via``: channel, sender and recipient;
* ``tags``: one row per tag entry, repeats and NULL entries kept, none for a
  missing or empty list;
* ``users``: eight columns, the photo URL from ``photo.content_url``.

Text is cut to its column width in characters; nothing is trimmed or
re-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskdata.schemas import TAG_WIDTH, TICKET_COLUMNS, TICKET_METRIC_COLUMNS, USER_COLUMNS, VIA_COLUMNS
from deskdata.schemas import Column as Spec


def cut(col: Column, width: int | None) -> Column:
    """The first ``width`` characters of text (NULL stays NULL)."""
    return col if width is None else F.substring(col, 1, width)


def project(docs: DataFrame, spec: Sequence[Spec], keep: Sequence[str] = ()) -> DataFrame:
    return docs.select(
        *keep, *[cut(F.col(c.path), c.width).cast(c.type).alias(c.name) for c in spec]
    )


def shred_tickets(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return project(docs, TICKET_COLUMNS, keep)


def shred_ticket_metrics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return project(docs, TICKET_METRIC_COLUMNS, keep)


def shred_via(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return project(docs, VIA_COLUMNS, keep)


def shred_users(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return project(docs, USER_COLUMNS, keep)


def explode_tags(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per tag entry: a lateral join of each ticket with its tags list."""
    return docs.select(*keep, F.col("id").alias("ticket_id"), F.explode("tags").alias("tag")).select(
        *keep, "ticket_id", cut(F.col("tag"), TAG_WIDTH).alias("tag")
    )


def shred_all(tickets: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables from ticket and user documents."""
    return {
        "tickets": shred_tickets(tickets),
        "ticket_metrics": shred_ticket_metrics(tickets),
        "tags": explode_tags(tickets),
        "via": shred_via(tickets),
        "users": shred_users(users),
    }


def shred_groups(docs: DataFrame) -> DataFrame:
    """The group dimension ``(id, name)`` from group documents; names kept as they are."""
    return docs.select(F.col("id").cast("bigint").alias("id"), F.col("name").cast("string").alias("name"))
