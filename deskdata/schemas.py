"""Declared schemas of the landed tables, the JSON documents and the warehouse.

Reading with a declared schema (never inference) keeps plans stable and lets
Parquet prune nested fields. The warehouse column specs are data: each entry
names the output column, where it comes from in a ticket or user document,
its type and, for text, the width it is cut to.
"""

from __future__ import annotations

from typing import NamedTuple

VIA_DDL = (
    "struct<channel: string, source: struct<rel: string, "
    "`from`: struct<channel: string, subject: string, ticket_id: bigint, name: string, address: string>, "
    "`to`: struct<name: string, address: string>>>"
)

_DURATION = "struct<business: int, calendar: int>"

METRIC_SET_DDL = (
    "struct<ticket_id: bigint, url: string, reopens: int, replies: int, "
    "assignee_stations: int, group_stations: int, "
    "created_at: timestamp, updated_at: timestamp, assigned_at: timestamp, "
    "initially_assigned_at: timestamp, assignee_updated_at: timestamp, "
    "requester_updated_at: timestamp, status_updated_at: timestamp, "
    "latest_comment_added_at: timestamp, solved_at: timestamp, "
    f"reply_time_in_minutes: {_DURATION}, first_resolution_time_in_minutes: {_DURATION}, "
    f"full_resolution_time_in_minutes: {_DURATION}, agent_wait_time_in_minutes: {_DURATION}, "
    f"requester_wait_time_in_minutes: {_DURATION}, on_hold_time_in_minutes: {_DURATION}>"
)

TICKET_FIELDS_DDL = (
    "id bigint, url string, external_id string, created_at timestamp, updated_at timestamp, "
    "generated_timestamp bigint, type string, subject string, raw_subject string, "
    "description string, priority string, status string, recipient string, "
    "requester_id bigint, submitter_id bigint, assignee_id bigint, organization_id bigint, "
    "group_id bigint, forum_topic_id bigint, problem_id bigint, has_incidents boolean, "
    "is_public boolean, due_at timestamp, custom_status_id bigint, brand_id bigint, "
    "allow_channelback boolean, allow_attachments boolean, from_messaging_channel boolean, "
    f"tags array<string>, via {VIA_DDL}, metric_set {METRIC_SET_DDL}"
)

USER_FIELDS_DDL = (
    "id bigint, email string, name string, phone string, photo struct<content_url: string>, "
    "role string, active boolean, last_login_at timestamp, created_at timestamp, "
    "updated_at timestamp, organization_id bigint"
)

ARRIVAL_DDL = "run_id string, page_no bigint, pos int"

# Landed tables, as the landing job writes them.
LANDED = {
    "ticket_versions": f"{ARRIVAL_DDL}, {TICKET_FIELDS_DDL}",
    "user_records": f"{ARRIVAL_DDL}, {USER_FIELDS_DDL}",
    "landed_pages": (
        "run_id string, entity string, page_no bigint, request_cursor string, status int, "
        "retry_after int, fetched_at timestamp, next_cursor string, end_of_stream boolean, "
        "has_more boolean, record_count int"
    ),
    "snapshot_files": (
        "file_path string, entity string, landed_at timestamp, size_bytes bigint, content string"
    ),
    "ticket_groups": (
        "id bigint, name string, description string, is_default boolean, deleted boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
    "sla_targets": "priority string, reply_target_minutes int, resolution_target_minutes int",
}


class Column(NamedTuple):
    """One warehouse column: output name, document path, Spark type, text width."""

    name: str
    path: str
    type: str
    width: int | None = None


TICKET_COLUMNS = [
    Column("id", "id", "bigint"),
    Column("url", "url", "string", 255),
    Column("external_id", "external_id", "string", 255),
    Column("created_at", "created_at", "timestamp"),
    Column("updated_at", "updated_at", "timestamp"),
    Column("generated_timestamp", "generated_timestamp", "bigint"),
    Column("type", "type", "string", 50),
    Column("subject", "subject", "string", 255),
    Column("raw_subject", "raw_subject", "string", 255),
    Column("description", "description", "string"),
    Column("priority", "priority", "string", 50),
    Column("status", "status", "string", 50),
    Column("recipient", "recipient", "string", 255),
    Column("requester_id", "requester_id", "bigint"),
    Column("submitter_id", "submitter_id", "bigint"),
    Column("assignee_id", "assignee_id", "bigint"),
    Column("organization_id", "organization_id", "bigint"),
    Column("group_id", "group_id", "bigint"),
    Column("forum_topic_id", "forum_topic_id", "bigint"),
    Column("problem_id", "problem_id", "bigint"),
    Column("has_incidents", "has_incidents", "boolean"),
    Column("is_public", "is_public", "boolean"),
    Column("due_at", "due_at", "timestamp"),
    Column("custom_status_id", "custom_status_id", "bigint"),
    Column("brand_id", "brand_id", "bigint"),
    Column("allow_channelback", "allow_channelback", "boolean"),
    Column("allow_attachments", "allow_attachments", "boolean"),
    Column("from_messaging_channel", "from_messaging_channel", "boolean"),
]

_M = "metric_set"
TICKET_METRIC_COLUMNS = [
    Column("agent_wait_time_in_minutes_business", f"{_M}.agent_wait_time_in_minutes.business", "int"),
    Column("agent_wait_time_in_minutes_calendar", f"{_M}.agent_wait_time_in_minutes.calendar", "int"),
    Column("assigned_at", f"{_M}.assigned_at", "timestamp"),
    Column("assignee_stations", f"{_M}.assignee_stations", "int"),
    Column("assignee_updated_at", f"{_M}.assignee_updated_at", "timestamp"),
    Column("first_resolution_time_business", f"{_M}.first_resolution_time_in_minutes.business", "int"),
    Column("first_resolution_time_calendar", f"{_M}.first_resolution_time_in_minutes.calendar", "int"),
    Column("full_resolution_time_business", f"{_M}.full_resolution_time_in_minutes.business", "int"),
    Column("full_resolution_time_calendar", f"{_M}.full_resolution_time_in_minutes.calendar", "int"),
    Column("group_stations", f"{_M}.group_stations", "int"),
    Column("initially_assigned_at", f"{_M}.initially_assigned_at", "timestamp"),
    Column("latest_comment_added_at", f"{_M}.latest_comment_added_at", "timestamp"),
    Column("on_hold_time_business", f"{_M}.on_hold_time_in_minutes.business", "int"),
    Column("on_hold_time_calendar", f"{_M}.on_hold_time_in_minutes.calendar", "int"),
    Column("reopens", f"{_M}.reopens", "int"),
    Column("replies", f"{_M}.replies", "int"),
    Column("reply_time_in_minutes_business", f"{_M}.reply_time_in_minutes.business", "int"),
    Column("reply_time_in_minutes_calendar", f"{_M}.reply_time_in_minutes.calendar", "int"),
    Column("requester_updated_at", f"{_M}.requester_updated_at", "timestamp"),
    Column("requester_wait_time_business", f"{_M}.requester_wait_time_in_minutes.business", "int"),
    Column("requester_wait_time_calendar", f"{_M}.requester_wait_time_in_minutes.calendar", "int"),
    Column("solved_at", f"{_M}.solved_at", "timestamp"),
    Column("status_updated_at", f"{_M}.status_updated_at", "timestamp"),
    Column("ticket_id", f"{_M}.ticket_id", "bigint"),
    Column("created_at", f"{_M}.created_at", "timestamp"),
    Column("updated_at", f"{_M}.updated_at", "timestamp"),
    Column("url", f"{_M}.url", "string", 255),
]

VIA_COLUMNS = [
    Column("ticket_id", "id", "bigint"),
    Column("channel", "via.channel", "string", 50),
    Column("source_channel", "via.source.from.channel", "string", 50),
    Column("source_subject", "via.source.from.subject", "string", 255),
    Column("source_ticket_id", "via.source.from.ticket_id", "bigint"),
    Column("rel", "via.source.rel", "string", 50),
    Column("source_from_name", "via.source.from.name", "string", 255),
    Column("source_from_address", "via.source.from.address", "string", 255),
    Column("source_to_name", "via.source.to.name", "string", 255),
    Column("source_to_address", "via.source.to.address", "string", 255),
]

USER_COLUMNS = [
    Column("id", "id", "bigint"),
    Column("email", "email", "string", 255),
    Column("name", "name", "string", 255),
    Column("phone", "phone", "string", 50),
    Column("photo_url", "photo.content_url", "string", 255),
    Column("role", "role", "string", 50),
    Column("active", "active", "boolean"),
    Column("last_login_at", "last_login_at", "timestamp"),
]

TAG_WIDTH = 255

WAREHOUSE_TABLES = ("tickets", "ticket_metrics", "tags", "via", "users")
