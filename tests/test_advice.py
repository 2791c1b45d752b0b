"""Test LLM drift advice, rename assessment and drift log query parameters."""

import json

import pytest

from feedwarden.jobs.resolve import ask_model, resolve_drift
from feedwarden.operators import adviser, drift_log
from feedwarden.operators.drift_topic import get_readable_messages
from feedwarden.operators.registry import get_active_contracts, get_contract_documents
from feedwarden.operators.rename_meaning import assess_renames
from feedwarden.plans.decisions import rename_meaning_review
from feedwarden.sources.tables import (
    DRIFT_LOG,
    DRIFT_MESSAGES,
    REGISTRY,
    get_table_locations,
)
from tests.brute_force import decisions as slow
from tests.expectations import load_tables
from tests.support import assert_same_rows, make_contract_row, make_dataframe, to_tuples


def test_prompts_include_contract_and_recent_events(spark, awkward_folder):
    prompts = adviser.build_prompts(
        get_readable_messages(DRIFT_MESSAGES.load(spark, awkward_folder)),
        get_active_contracts(REGISTRY.load(spark, awkward_folder)),
        DRIFT_LOG.load(spark, awkward_folder),
    )
    prompts_by_id = {
        key: json.loads(text)
        for key, text in to_tuples(prompts.select("message_id", "question"))
    }
    tables = load_tables(awkward_folder)
    field_by_event_id = {event.event_id: event.field_name for event in tables.log}
    for message_id, _, field_name, _, field_count, history, _ in slow.agent_context(
        tables
    ):
        prompt = prompts_by_id.pop(message_id)
        assert prompt["drift"]["field_name"] == field_name
        assert len(prompt.get("contract", {}).get("fields", [])) == (field_count or 0)
        assert [event["field_name"] for event in prompt["history"]] == [
            field_by_event_id[key] for key in history
        ]
    assert not prompts_by_id


def test_deduplicates_prompts_and_escalates_failures(spark, tmp_path):
    call_log = tmp_path / "calls"

    def fake_model(_instructions, prompt):
        with call_log.open("a") as file:
            file.write(prompt + "\n")
        if prompt == "hard":
            raise TimeoutError("no answer")
        # Synthetic response, not real model output.
        return '```json\n{"decision": "auto_heal", "reasoning": "Fine."}\n```'

    prompts = make_dataframe(
        spark,
        "message_id BIGINT, question STRING",
        [(1, "easy"), (2, "easy"), (3, "hard")],
    )
    verdicts = adviser.query_model(prompts, fake_model, attempts=2, pause_seconds=0)
    assert_same_rows(
        verdicts.select("message_id", "route", "error"),
        [
            (1, "auto_heal", None),
            (2, "auto_heal", None),
            (3, "escalate", "TimeoutError('no answer')"),
        ],
    )
    assert sorted(call_log.read_text().split()) == ["easy", "hard", "hard"]


def test_rerun_sends_only_new_or_failed_prompts(spark, tmp_path):
    call_log = tmp_path / "calls"

    def fake_model(_instructions, prompt):
        with call_log.open("a") as file:
            file.write(prompt + "\n")
        if call_log.read_text().count("hard") == 1 and prompt == "hard":
            raise TimeoutError
        return "{}"

    def query_and_count(*prompt_texts):
        prompts = make_dataframe(
            spark, "message_id BIGINT, question STRING", enumerate(prompt_texts)
        )
        reply_cache = adviser.open_reply_cache(spark, f"{tmp_path}/replies")
        verdicts = adviser.query_model(
            prompts, fake_model, attempts=1, memory=reply_cache
        )
        return tuple(verdicts.selectExpr("count(*)", "count(error)").first())

    assert query_and_count("easy", "hard") == (2, 1)
    assert (
        query_and_count("easy", "hard", "new")
        == query_and_count("easy", "hard", "new")
        == (3, 0)
    )
    assert sorted(call_log.read_text().split()) == ["easy", "hard", "hard", "new"]


def test_offline_verdicts_auto_heal_only_safe_drift_via_resolver(
    spark, awkward_folder, tmp_path
):
    messages, registry, log = get_table_locations(
        awkward_folder, DRIFT_MESSAGES, REGISTRY, DRIFT_LOG
    )
    verdicts = ask_model(spark, messages, registry, log, f"{tmp_path}/asked")
    auto_heal_ids = {
        key
        for (key,) in to_tuples(
            verdicts.filter("route = 'auto_heal'").select("message_id")
        )
    }
    rule_decisions = slow.decide_by_rules(load_tables(awkward_folder))
    assert auto_heal_ids and auto_heal_ids <= {
        row[0] for row in rule_decisions if row[4] in ("safe", "repeat")
    }

    ask_model(spark, messages, registry, log, f"{tmp_path}/asked")
    assert (
        adviser.open_reply_cache(spark, f"{tmp_path}/asked/replies")
        .rows_of(1)
        .isEmpty()
    )

    resolved = resolve_drift(
        spark, messages, f"{tmp_path}/asked/verdicts", registry, f"{tmp_path}/out"
    )
    assert {
        key for (key,) in to_tuples(resolved.heals.select("request_seq"))
    } == auto_heal_ids


def test_rename_verdicts(spark):
    expected = {
        "order_amt → orderAmount_v2": ("cosmetic", "same_words"),
        "city -> city_new": ("cosmetic", "same_words"),
        "net_price → gross_price": ("meaning_changed", "both_names_declared"),
        "city → zone": ("unclear", "no_word_in_common"),
        "phone → telephone": ("unclear", "no_word_in_common"),
        "old_price → new_price": ("meaning_changed", "contrasting_words"),
        "usd_to_eur → eur_to_usd": ("meaning_changed", "direction_changed"),
        "eur_usd → usd_eur": ("unclear", "words_reordered"),
        "rate → rate_v2": ("meaning_changed", "rejected_before"),
        "net_price → net_code": ("meaning_changed", "name_implies_other_type"),
        "ship_date → order_date": ("meaning_changed", "rejected_before"),
        "city → city_name": ("cosmetic", "approved_before"),
        "city → home_city": ("unclear", "some_words_differ"),
        "city": ("unclear", "unreadable_names"),
    }
    log_rows = [(rename, "PENDING_APPROVAL") for rename in expected]
    log_rows += [
        ("ship_date → order_date", "REJECTED"),
        ("city → city_name", "APPROVED"),
    ] * 3
    log_rows += [("rate → rate_v2", "REJECTED")] * 5
    log = make_dataframe(
        spark, "field_name STRING, resolution_status STRING", log_rows
    ).selectExpr(
        "*",
        "field_name AS event_id",
        "'shop' AS vendor_id",
        "'column_rename' AS drift_type",
    )
    registry = [
        make_contract_row(
            "shop", city="STRING", net_price="DOUBLE", gross_price="DOUBLE"
        ),
        make_contract_row("other", net_code="STRING"),
    ]
    assessments = assess_renames(
        log, get_active_contracts(make_dataframe(spark, REGISTRY.schema, registry))
    )
    rows = to_tuples(assessments.select("event_id", "verdict", "evidence"))
    assert {row[0]: row[1:] for row in rows} == expected


def test_conclusive_rename_verdicts_match_human_labels(spark, test_data):
    reviews = spark.read.parquet(
        f"{test_data}/sf0.1/rename_reviews.parquet"
    ).selectExpr(
        "string(review_id) AS event_id",
        "vendor_id",
        "'column_rename' AS drift_type",
        "'PENDING_APPROVAL' AS resolution_status",
        "concat(old_name, ' → ', new_name) AS field_name",
        "label",
    )
    assessments = assess_renames(reviews, get_active_contracts(REGISTRY.empty(spark)))
    assessments = assessments.join(reviews, "event_id").filter(
        "label IN ('cosmetic', 'meaning_changed')"
    )
    coverage, accuracy = assessments.selectExpr(
        "avg(int(verdict != 'unclear'))", "avg(int(nullif(verdict, 'unclear') = label))"
    ).first()
    assert coverage > 0.4 and accuracy > 0.9


def test_every_pending_rename_is_assessed_once(spark, awkward_folder, as_if_large):
    pending = [
        (e.event_id,)
        for e in load_tables(awkward_folder).log
        if (e.drift_type, e.resolution_status) == ("column_rename", "PENDING_APPROVAL")
    ]
    assert_same_rows(
        rename_meaning_review(spark, awkward_folder).select("event_id"), pending
    )


def test_log_queries_apply_filters_and_enforce_limit_bounds(spark, awkward_folder):
    log = DRIFT_LOG.load(spark, awkward_folder)
    events = load_tables(awkward_folder).log_by_vendor["hot"]
    latest_ids = [e.event_id for e in reversed(events) if e.severity == "LOW"][:3]
    actual = drift_log.get_latest_events(log, vendor_id="hot", severity="low", limit=3)
    assert_same_rows(actual.select("position", "event_id"), enumerate(latest_ids, 1))
    assert (
        drift_log.get_recent_history(log, 999).filter("vendor_id = 'hot'").count() == 50
    )
    for limit in (0, 501):
        with pytest.raises(ValueError, match="limit"):
            drift_log.get_latest_events(log, limit=limit)


def test_fetches_contract_by_vendor_id(spark, awkward_folder):
    registry = REGISTRY.load(spark, awkward_folder)
    assert to_tuples(get_contract_documents(registry, "hot").select("version")) == [
        ("1.9.0",)
    ]
    assert get_contract_documents(registry, "nobody' OR true --").isEmpty()
