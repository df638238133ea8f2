"""A shareable copy of the ticket and user data in which nobody can be identified.

Ids of tickets, people and organizations become stand-ins (``functions.pseudonyms``),
the same in both tables, so that all records still join. The names, emails and
phones of all known users are removed from subjects and descriptions, and so
is anything that looks like an address. Users are released with invented ones.
The key behind the stand-ins is not written; without one given, it is made for
the release and forgotten.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.functions.pseudonyms import require_plain_ids, stand_in
from deskdata.operators.redact import without_strings
from deskdata.operators.versions import latest_version
from deskdata.sources import landed

#: Ticket columns with ids, and whose ids they are.
IDS = {"id": "ticket", "requester_id": "person", "assignee_id": "person", "organization_id": "organization"}
TEXTS = ["subject", "description"]
KEPT_AS_IS = ["run_id", "page_no", "pos", "created_at", "updated_at", "status", "priority"]
_ADDRESS = r"[\p{L}\p{N}._%+'-]+@[\p{L}\p{N}.-]+"
_AT = r"(?<=[^ \t\n\x0B\f\r])@(?=[^ \t\n\x0B\f\r])"


def released_tickets(tickets: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Every ticket record, with stand-ins for its ids and texts that name no known user."""
    known = reduce(DataFrame.unionByName, [users.select(F.col(c).alias("string")) for c in ("name", "email", "phone")])
    clean, mark = without_strings(tickets.select(*KEPT_AS_IS, *IDS, *TEXTS), TEXTS, known)

    def without_addresses(text: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(text, _ADDRESS, mark), _AT, mark)

    ids = {c: stand_in(F.col(c), kind, key) for c, kind in IDS.items()}
    texts = {c: without_addresses(F.col(c)) for c in TEXTS}
    order = ["run_id", "page_no", "pos", *IDS, "created_at", "updated_at", "status", "priority", *TEXTS]
    return clean.withColumns(ids | texts).select(order)


def released_users(users: DataFrame, key: str) -> DataFrame:
    """The newest record of each user, with the tickets' stand-in and an invented name, email and phone."""
    number = F.abs(F.col("id")).cast("string")
    given = latest_version(users).select(
        stand_in(F.col("id"), "person", key).alias("id"), "role", "active", stand_in(F.col("organization_id"), "organization", key).alias("organization_id")
    )
    return given.select(
        "id", F.concat(F.lit("Person "), number).alias("name"), F.concat(F.lit("person"), number, F.lit("@example.com")).alias("email"),
        F.concat(F.lit("+000 "), number).alias("phone"), "role", "active", "organization_id",
    )


def release(spark: SparkSession, root: str, target: str, key: str | None = None) -> None:
    """Write ``tickets`` and ``users`` under ``target``, fit to be shared."""
    key = key or secrets.token_hex(32)
    tickets, users = landed.ticket_versions(spark, root), landed.user_records(spark, root)
    require_plain_ids(tickets, list(IDS))
    require_plain_ids(users, ["id", "organization_id"])
    released_tickets(tickets, users, key).write.parquet(f"{target}/tickets")
    released_users(users, key).write.parquet(f"{target}/users")


def anonymized_release(spark: SparkSession, root: str) -> DataFrame:
    """Write a release to a fresh folder and return its tickets."""
    target = fresh_dir(spark, "release")
    release(spark, root, target)
    return spark.read.parquet(f"{target}/tickets")
