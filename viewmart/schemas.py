"""Explicit schemas for messages, events and warehouse tables. Schema inference is never used."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Fields = Mapping[str, str]

# The columns of Spark's Kafka source.
MESSAGE_FIELDS = {
    "key": "binary",
    "value": "binary",
    "topic": "string",
    "partition": "bigint",
    "offset": "bigint",
    "timestamp": "timestamp",
    "timestamptype": "int",
}

COMMIT_FIELDS = {
    "group_id": "string",
    "topic": "string",
    "partition": "bigint",
    "next_offset": "bigint",
    "committed_at": "timestamp",
}

# The fields that the shop's tracker sends, with their types, in message order.
EVENT_FIELDS = {
    "_id": "string",
    "time_stamp": "bigint",
    "ip": "string",
    "user_agent": "string",
    "resolution": "string",
    "user_id_db": "string",
    "device_id": "string",
    "api_version": "string",
    "store_id": "string",
    "local_time": "string",
    "show_recommendation": "string",
    "current_url": "string",
    "referrer_url": "string",
    "email_address": "string",
    "recommendation": "boolean",
    "utm_source": "boolean",
    "utm_medium": "boolean",
    "collection": "string",
    "product_id": "string",
    "option": (
        "array<struct<option_label:string,option_id:string,value_label:string,value_id:string>>"
    ),
    "id": "string",
}

ARCHIVE_FIELDS = {"archive_id": "bigint", "received_at": "timestamp", **EVENT_FIELDS}

# Event types, as stored in the `collection` column.
HOME_VIEW = "view_home"
PRODUCT_VIEW = "view_product_detail"
CART = "add_to_cart"
CHECKOUT = "begin_checkout"
ORDER = "place_order"

FACT_TABLE = "fact_views"

# Event fields stored in the fact table, in column order.
VIEW_COLUMNS = (
    "_id",
    "api_version",
    "collection",
    "current_url",
    "device_id",
    "email_address",
    "ip",
    "local_time",
    "option",
    "product_id",
    "referrer_url",
    "store_id",
    "time_stamp",
    "user_agent",
)

FACT_FIELDS = {
    **{name: EVENT_FIELDS[name] for name in VIEW_COLUMNS},
    "option": "string",
    "inserted_at": "timestamp",
}

# Lineage of a fact row (topic or archive). Columns that do not apply to its source are null.
LINEAGE_FIELDS = {
    "partition": "bigint",
    "offset": "bigint",
    "batch_no": "int",
    "archive_id": "bigint",
}

# Dimension table schemas, in load order.
DIMENSION_FIELDS = {
    "dim_time": {"date": "date", "hour": "int", "day_of_week": "string"},
    "dim_product": {"product_id": "string", "url": "string"},
    "dim_referrer": {"referrer_url": "string", "domain_name": "string"},
    "dim_user_agent": {"user_agent": "string", "browser": "string", "os": "string"},
}

DIMENSION_KEYS = {
    "dim_time": ["date", "hour"],
    "dim_product": ["product_id"],
    "dim_referrer": ["referrer_url"],
    "dim_user_agent": ["user_agent"],
}

AGENT_RULE_FIELDS = {
    "rule_no": "bigint",
    "kind": "string",
    "pattern": "string",
    "family": "string",
}

ERASURE_FIELDS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "email_address": "string",
    "device_id": "string",
}


@dataclass(frozen=True)
class EventSchema:
    """Schema for decoding messages, with the names of extra fields to store in the fact table.

    Supported types are string, boolean, int, bigint, double, and structs or arrays of these.
    """

    fields: Fields = field(default_factory=lambda: EVENT_FIELDS)
    added: Sequence[str] = ()

    def __post_init__(self) -> None:
        _validate_fields(
            self.fields, {name: EVENT_FIELDS[name] for name in VIEW_COLUMNS}
        )
        for name in self.added:
            if name not in self.fields or name.lower() in (
                *FACT_FIELDS,
                *LINEAGE_FIELDS,
                "date",
            ):
                raise ValueError(
                    f"{name} must be an event field that facts do not have already."
                )

    @property
    def added_fields(self) -> Fields:
        """The extra fact table fields and their types."""
        return {name: self.fields[name] for name in self.added}

    @property
    def view_fields(self) -> Fields:
        """All fields that must be decoded to build a fact row."""
        return {name: self.fields[name] for name in (*VIEW_COLUMNS, *self.added)}


def resolve_fields(fields: Fields | Iterable[str]) -> Fields:
    """Look up field names in the standard event schema, or return a mapping unchanged."""
    return (
        fields
        if isinstance(fields, Mapping)
        else {name: EVENT_FIELDS[name] for name in fields}
    )


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def require_fields(df: DataFrame, fields: Fields) -> None:
    """Raise ValueError listing any `fields` that are missing from `df` or have the wrong type."""
    _validate_fields(dict(df.dtypes), fields)


def _validate_fields(actual: Fields, expected: Fields) -> None:
    mismatches = [
        f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if mismatches:
        raise ValueError("Unexpected input schema: " + "; ".join(mismatches))
