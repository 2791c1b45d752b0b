"""Drift resolution queries: message routing, model replies, rule-based decisions and approvals."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.jobs import approve, resolve
from feedwarden.operators import approvals, resolution
from feedwarden.operators.adviser import Model, offline_model
from feedwarden.operators.drift_log import APPROVAL_COLUMNS, build_approval_queues
from feedwarden.operators.drift_topic import get_readable_messages
from feedwarden.operators.registry import get_active_contracts
from feedwarden.operators.rename_meaning import assess_renames
from feedwarden.scratch import new_scratch_folder
from feedwarden.sources.tables import (
    AGENT_REPLIES,
    APPROVAL_REQUESTS,
    DRIFT_LOG,
    DRIFT_MESSAGES,
    REGISTRY,
    get_table_locations,
)

_HEAL_COLUMNS = ["vendor_id", "drift_type", "field_name", "status_code", "version"]


def filter_drift_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drift messages routed to each filtered subscription."""
    output_path = new_scratch_folder(spark, "route")
    return resolve.route_messages(
        spark, DRIFT_MESSAGES.inside(folder), output_path
    ).selectExpr(
        "subscription",
        "message_id",
        "published_at",
        "attributes.vendor_id",
        "attributes.drift_type",
        "attributes.severity",
    )


def agent_context(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each drift message with its vendor's contract and last five logged events."""
    contracts = get_active_contracts(REGISTRY.load(spark, folder))
    log = DRIFT_LOG.load(spark, folder)
    return resolution.build_decision_context(
        _load_drift_messages(spark, folder), contracts, log
    )


def model_drift_verdicts(
    spark: SparkSession, folder: str, model: Model = offline_model
) -> DataFrame:
    """Return an LLM decision for each drift message, using a rule-based stub by default."""
    input_paths = get_table_locations(folder, DRIFT_MESSAGES, REGISTRY, DRIFT_LOG)
    return resolve.ask_model(
        spark, *input_paths, new_scratch_folder(spark, "ask"), model
    ).select(
        "message_id",
        "vendor_id",
        "drift_type",
        "field_name",
        "decision",
        "reasoning",
        "route",
        "model",
    )


def parse_agent_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the decision, reasoning and route from each raw model reply."""
    return resolution.parse_replies(AGENT_REPLIES.load(spark, folder)).drop(
        "replied_at", "reply"
    )


def decide_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return a decision for each drift message based on the rules and recent history."""
    return _compute_rule_decisions(spark, folder).select(
        "message_id", "vendor_id", "field_name", "is_repeat", "reason", "decision"
    )


def agent_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return model decisions that differ from the rule-based decisions."""
    return resolution.audit_model_decisions(
        _compute_rule_decisions(spark, folder), AGENT_REPLIES.load(spark, folder)
    )


def resolve_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Heal or escalate each drift message based on the model's reply and return its log row."""
    return _run_resolution(spark, folder).log_rows.drop(*APPROVAL_COLUMNS)


def auto_heal_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each auto-heal selected by the model."""
    return _run_resolution(spark, folder).heals.selectExpr(
        "request_seq AS message_id", *_HEAL_COLUMNS
    )


def pending_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract owner's queue of drift events pending approval."""
    return build_approval_queues(
        DRIFT_LOG.load(spark, folder), REGISTRY.load(spark, folder)
    )


def rename_meaning_review(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each pending rename as a cosmetic or semantic change."""
    contracts = get_active_contracts(REGISTRY.load(spark, folder))
    return assess_renames(DRIFT_LOG.load(spark, folder), contracts)


def approval_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each approval request."""
    requests = APPROVAL_REQUESTS.load(spark, folder)
    log = DRIFT_LOG.load(spark, folder)
    responses = approvals.build_approval_responses(requests, log)
    return responses.select("request_id", "event_id", "status_code", "new_status")


def apply_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drift log with manual approvals and rejections merged in."""
    input_paths = get_table_locations(folder, APPROVAL_REQUESTS, DRIFT_LOG)
    return approve.apply_approvals(
        spark, *input_paths, new_scratch_folder(spark, "approve")
    )


def apply_approved_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Apply newly approved drift events and return the resulting contract versions."""
    input_paths = get_table_locations(folder, APPROVAL_REQUESTS, DRIFT_LOG, REGISTRY)
    outcomes = approve.apply_approved_drift(
        spark, *input_paths, new_scratch_folder(spark, "approved")
    )
    return outcomes.selectExpr("request_key AS event_id", *_HEAL_COLUMNS)


def _load_drift_messages(spark: SparkSession, folder: str) -> DataFrame:
    return get_readable_messages(DRIFT_MESSAGES.load(spark, folder))


def _compute_rule_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return resolution.decide_by_rules(
        _load_drift_messages(spark, folder), DRIFT_LOG.load(spark, folder)
    )


def _run_resolution(spark: SparkSession, folder: str) -> resolve.ResolutionResult:
    input_paths = get_table_locations(folder, DRIFT_MESSAGES, AGENT_REPLIES, REGISTRY)
    return resolve.resolve_drift(
        spark, *input_paths, new_scratch_folder(spark, "resolve")
    )
