"""Feed queries: envelope parsing, schema inference, value profiling and gap detection."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs import ingest
from feedwarden.operators import envelopes, inference, monitoring, nested, profiles
from feedwarden.operators.inference import Census
from feedwarden.operators.registry import get_active_contracts
from feedwarden.scratch import new_scratch_folder
from feedwarden.sources.tables import FEED, PRODUCT_EVENTS, REGISTRY


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid delivery into a typed envelope row."""
    return envelopes.envelopes(FEED.load(spark, folder))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Classify, quarantine and return the messages that cannot be processed."""
    output_path = new_scratch_folder(spark, "quarantine")
    quarantined_messages = ingest.quarantine_dead_letters(
        spark, FEED.inside(folder), output_path
    )
    return envelopes.format_dead_letters(quarantined_messages)


def payload_value_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each payload value, returning one row per message and field."""
    return inference.infer_value_types(_load_valid_messages(spark, folder))


def infer_live_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each vendor's flat schema per day, including observed nullability."""
    return Census.take(_load_valid_messages(spark, folder)).live_schema.drop(
        "message_count"
    )


def infer_json_column_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of product events' JSON properties for each event type."""
    return inference.infer_json_schema(
        PRODUCT_EVENTS.load(spark, folder), "event_type", "props"
    )


def batch_inference_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count parsed and skipped messages per day and vendor, and flag comparable batches."""
    contracts = get_active_contracts(REGISTRY.load(spark, folder))
    return inference.compute_batch_statistics(
        envelopes.decode(FEED.load(spark, folder)), contracts
    )


def live_schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which each field kept the same type, regardless of any contract."""
    return monitoring.build_schema_history(
        Census.take(_load_valid_messages(spark, folder)).stored()
    )


def masked_field_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Detect fields that became mostly missing or null while some messages still had the key."""
    return monitoring.detect_masked_field_loss(
        Census.take(_load_valid_messages(spark, folder)).stored()
    )


def payload_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize payload key sets by vendor and declared schema version."""
    return profiles.summarize_payload_shapes(_load_valid_messages(spark, folder))


def nested_schema_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paths and types of nested payload fields."""
    return nested.profile_nested_paths(_load_valid_messages(spark, folder))


def field_distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct count of each field."""
    return profiles.estimate_distinct_counts(_load_valid_messages(spark, folder))


def numeric_field_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range and approximate quantiles of each numeric field."""
    return profiles.compute_numeric_quantiles(_load_valid_messages(spark, folder))


def frequent_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values with a frequency of at least 20% in each string field."""
    return profiles.find_frequent_values(_load_valid_messages(spark, folder))


def delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each vendor's delivery lag."""
    return profiles.compute_delivery_lags(_load_valid_messages(spark, folder))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect lost messages from gaps in each vendor's sequence numbers."""
    return monitoring.find_sequence_gaps(_load_valid_messages(spark, folder))


def silent_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Find vendors that have a contract but have sent no messages for a week."""
    return monitoring.find_silent_vendors(
        FEED.load(spark, folder), REGISTRY.load(spark, folder)
    )


def _load_valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.get_valid_messages(FEED.load(spark, folder))
