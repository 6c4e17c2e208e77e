"""Jobs that load and inspect the JSON payloads of outbox messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tidemark.errors import BadPayloadError
from tidemark.functions.json_records import ANY_OBJECT
from tidemark.functions.json_tree import (
    as_integer,
    as_number,
    as_string,
    as_array,
    get_json_type,
    get_node,
)
from tidemark.jobs.billing import WEEK, create_table_stream, load
from tidemark.operators.payloads import (
    VARIANT_COLUMN,
    list_violations,
    profile_json_paths,
    with_variant,
)
from tidemark.storage import generate_unique_path
from tidemark.streaming.routing import RecordLoader

logger = logging.getLogger(__name__)

# Expected schema of a message payload.
MESSAGE_SCHEMA = StructType(
    [
        StructField("qty", IntegerType(), nullable=False),
        StructField("paid", BooleanType(), nullable=False),
        StructField("label", StringType()),
        StructField("due", DateType()),
        StructField("tags", ArrayType(StringType(), containsNull=False)),
        StructField("origin", ANY_OBJECT),
    ]
)
TYPED_FIELDS = ("qty", "paid", "label", "due", "tags")


def stream_json_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly batches until one contains an invalid payload, and return the loaded rows."""
    columns = ["message_id", "created_at", "payload"]
    stream = create_table_stream(
        spark, data_dir, "outbox_messages", "created_at", columns, step=WEEK
    )
    output_dir = generate_unique_path(spark, "messages")
    loader = RecordLoader(
        stream, output_dir, "message_id", "payload", MESSAGE_SCHEMA, strict=True
    )
    try:
        stream.catch_up(loader, f"{output_dir}/checkpoint")
    except BadPayloadError as exc:
        logger.warning("the load stopped: %s", exc)
    return loader.loaded.read().select("message_id", *TYPED_FIELDS)


def stream_json_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid payloads, quarantine invalid ones, and return each message's values or error."""
    stream = create_table_stream(
        spark, data_dir, "outbox_messages", "message_id", ["message_id", "payload"]
    )
    output_dir = generate_unique_path(spark, "messages")
    loader = RecordLoader(stream, output_dir, "message_id", "payload", MESSAGE_SCHEMA)
    stream.catch_up(loader, f"{output_dir}/checkpoint")
    quarantined_df = loader.quarantine.read().select("message_id", "error")
    valid_df = loader.loaded.read().select("message_id", *TYPED_FIELDS)
    return quarantined_df.unionByName(valid_df, allowMissingColumns=True)


def json_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level schema violations for payloads that are JSON objects."""
    messages_df = load(spark, data_dir, "outbox_messages")
    return list_violations(messages_df, "message_id", "payload", MESSAGE_SCHEMA)


def json_tree_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract values from each payload by JSON path, without a schema or type coercion."""
    variant = col(VARIANT_COLUMN)
    return with_variant(load(spark, data_dir, "outbox_messages"), "payload").select(
        "message_id",
        coalesce(get_json_type(variant), lit("invalid")).alias("root_kind"),
        as_string(get_node(variant, "$.origin.site")).alias("site"),
        as_integer(get_node(variant, "$.origin.rack")).alias("rack"),
        as_number(get_node(variant, "$.origin.route[0].ms")).alias("first_hop_ms"),
        array_size(as_array(get_node(variant, "$.tags"))).alias("n_tags"),
        as_string(get_node(variant, "$.tags[0]")).alias("first_tag"),
    )


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each JSON path and value type in the payloads to detect schema drift."""
    profile_df = profile_json_paths(
        load(spark, data_dir, "outbox_messages"), "message_id", "payload"
    )
    return profile_df.withColumnsRenamed(
        {"n_rows": "n_messages", "first": "first_message_id"}
    )
