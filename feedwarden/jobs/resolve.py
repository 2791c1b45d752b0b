"""Jobs that consume the drift topic."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs.heal import heal_once
from feedwarden.operators import adviser, drift_topic, resolution
from feedwarden.operators.frames import with_columns
from feedwarden.operators.registry import get_active_contracts
from feedwarden.scratch import materialize
from feedwarden.session import run_concurrently
from feedwarden.sources.sinks import (
    append_to_log,
    replace_table,
    require_disjoint_paths,
)
from feedwarden.sources.tables import AGENT_REPLIES, DRIFT_LOG, DRIFT_MESSAGES, REGISTRY


class ResolutionResult(NamedTuple):
    """Drift log rows for the resolved messages and the outcomes of any resulting heals."""

    log_rows: DataFrame
    heals: DataFrame


def resolve_drift(
    spark: SparkSession, messages: str, replies: str, registry: str, output: str
) -> ResolutionResult:
    """Log each drift message with the model's resolution, then apply auto-heals to the contracts.

    Writes ``drift_log`` partitioned by day, ``unreadable_messages``, and the ``heal-contracts``
    tables. Idempotent: a rerun does not duplicate log rows or version bumps.
    """
    require_disjoint_paths(spark, output, messages, replies, registry)
    messages_df = DRIFT_MESSAGES.read(spark, messages)
    unreadable_df = drift_topic.unreadable_messages(messages_df)
    log_rows, _ = run_concurrently(
        spark,
        lambda: resolve_and_log_messages(
            messages_df, AGENT_REPLIES.read(spark, replies), output
        ),
        lambda: replace_table(unreadable_df, f"{output}/unreadable_messages"),
    )
    changes = resolution.get_auto_healed_changes(log_rows, seq="message_id")
    return ResolutionResult(
        log_rows, heal_once(changes, REGISTRY.read(spark, registry), output)
    )


def resolve_and_log_messages(
    messages_df: DataFrame, replies: DataFrame, output: str
) -> DataFrame:
    """Resolve the readable messages, append new ones to the log, and return all resolved rows."""
    log_rows = materialize(
        resolution.resolve_messages(
            drift_topic.get_readable_messages(messages_df), replies
        )
    )
    append_to_log(log_rows, output, "message_id")
    return log_rows


def route_messages(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Fan out each drift message, unchanged, to the partition of every matching subscription."""
    require_disjoint_paths(spark, output, messages)
    routed_df = drift_topic.route(DRIFT_MESSAGES.read(spark, messages))
    return replace_table(
        routed_df, f"{output}/subscriptions", partition_by=["subscription"]
    )


def ask_model(
    spark: SparkSession,
    messages: str,
    registry: str,
    log: str,
    output: str,
    model: adviser.Model = adviser.offline_model,
) -> DataFrame:
    """Prompt a language model with each drift message, its contract and the last five events.

    Writes ``verdicts``, which ``resolve-drift`` accepts as its replies input. Model responses are
    cached in ``replies``, so a rerun does not repeat successful calls.
    """
    require_disjoint_paths(spark, output, messages, registry, log)
    prompts = adviser.build_prompts(
        drift_topic.get_readable_messages(DRIFT_MESSAGES.read(spark, messages)),
        get_active_contracts(REGISTRY.read(spark, registry)),
        DRIFT_LOG.read(spark, log),
    )
    reply_cache = adviser.open_reply_cache(spark, f"{output}/replies")
    verdicts = with_columns(
        adviser.query_model(materialize(prompts), model, memory=reply_cache),
        reply_id="message_id",
        replied_at="current_timestamp()",
    )
    return replace_table(verdicts, f"{output}/verdicts")
