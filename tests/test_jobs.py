"""Tests for batch job outputs and their idempotency across reruns and restarts."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from feedwarden import cli
from feedwarden.jobs import approve, detect, heal, ingest, loop, marts, onboard, resolve
from feedwarden.plans.drift import publish_drift_events
from feedwarden.sources import tables
from feedwarden.sources.tables import (
    DRIFT_LOG,
    FEED,
    HEAL_REQUESTS,
    REGISTRY,
    get_table_locations,
)
from tests.brute_force import contracts as slow
from tests.brute_force import terms
from tests.brute_force.drift import iter_backfilled_records
from tests.expectations import compute_expected_rows, load_tables
from tests.support import (
    assert_same_rows,
    at,
    make_contract_row,
    delivery,
    to_tuples,
    write_rows,
)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def stored(spark, output):
    def read_table(table, *columns):
        return spark.read.parquet(f"{output}/{table}").selectExpr(*columns or "*")

    return read_table


@pytest.fixture
def shop(tmp_path):
    """Return the paths of a two-day feed and a registry whose contract lacks the ``tag`` field."""
    feed_rows = [
        delivery(1, at(3), "shop", {"id": 1, "tag": "a"}),
        delivery(2, at(4), "shop", {"id": 2, "tag": "b"}),
        delivery(2, at(4), "shop", {"id": 2, "tag": "b"}),
        delivery(3, at(4), "stranger", {"id": 3}),
        # Synthetic corrupt message.
        (4, at(4), "shop", None, b"\xff{"),
    ]
    return (
        write_rows(FEED, feed_rows, tmp_path / "feed"),
        write_rows(
            REGISTRY, [make_contract_row("shop", id="INT")], tmp_path / "registry"
        ),
    )


def test_detector_writes_all_output_tables(spark, shop, output, stored):
    detect.detect_drift(spark, *shop, output)
    assert_same_rows(
        stored("events", "day(batch_date)", "field_name"), [(3, "tag"), (4, "tag")]
    )
    assert_same_rows(stored("drift_topic", "attributes.severity"), [("LOW",)] * 2)
    assert_same_rows(stored("dead_letters", "reason", "data"), [("not_utf8", b"\xff{")])
    assert_same_rows(
        stored("skipped_vendors", "vendor_id", "reason"), [("stranger", "unregistered")]
    )


def test_rerun_overwrites_day_partition_with_empty_result(
    spark, shop, output, stored, tmp_path
):
    detect.detect_drift(spark, *shop, output)
    healed_registry = write_rows(
        REGISTRY,
        [make_contract_row("shop", id="INT", tag="STRING")],
        tmp_path / "healed",
    )
    day = at(4).date()
    assert detect.detect_drift(
        spark, shop[0], healed_registry, output, day, day
    ).isEmpty()
    for table in ("events", "drift_topic"):
        assert to_tuples(stored(table, "day(batch_date)")) == [(3,)]
    assert stored("dead_letters").count() == 1


def test_jobs_reject_output_path_overlapping_input(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        detect.detect_drift(spark, *shop, str(tmp_path))


def test_published_messages_round_trip_to_drift_events(spark, awkward_folder):
    events = []
    for day, vendor, seq, *attributes, detected_at, text in to_tuples(
        publish_drift_events(spark, awkward_folder)
    ):
        payload = json.loads(text)
        auto_heal_flag = json.dumps(payload["is_safe_to_auto_heal"])
        assert attributes == [
            payload["drift_type"],
            payload["severity"],
            auto_heal_flag,
        ]
        assert payload.pop("vendor_id") == vendor
        payload_detected_at = datetime.fromisoformat(payload.pop("detected_at"))
        assert payload_detected_at.isoformat() == detected_at.isoformat()
        events.append((day, vendor, seq, *payload.values(), detected_at))
    assert_same_rows(
        events, compute_expected_rows("stream_detect_drift", awkward_folder)
    )


def test_healed_registry_keeps_history_and_other_vendors(spark, awkward_folder, output):
    heal.heal_contracts(
        spark, *get_table_locations(awkward_folder, HEAL_REQUESTS, REGISTRY), output
    )
    input_tables = load_tables(awkward_folder)
    outcomes, contracts = slow.healed(input_tables)
    existing_rows = input_tables.rows("vendor_contracts")
    for row in existing_rows:
        if row.vendor_id in contracts and row.status == "ACTIVE":
            row.status = "DEPRECATED"
    rows = to_tuples(REGISTRY.read(spark, f"{output}/registry"))
    new_active_rows = [
        row for row in rows if row[0] in contracts and row[3] == "ACTIVE"
    ]
    new_versions = Counter(rows) - Counter(to_tuples(map(vars, existing_rows)))
    assert len(rows) == len(existing_rows) + new_versions.total()
    assert_same_rows(
        [(row[0], row[2]) for row in new_versions.elements()],
        [(vendor, version) for _, vendor, status, version in outcomes if status == 200],
    )
    assert_same_rows(
        [(row[0], row[2], json.loads(row[4]), row[9]) for row in new_active_rows],
        [
            (
                vendor,
                healed.version,
                [*map(slow.with_defaults, healed.entries)],
                healed.updated_at,
            )
            for vendor, healed in contracts.items()
        ],
    )
    refused_df = spark.read.parquet(f"{output}/refused_changes").filter(
        "reason IS NOT NULL"
    )
    assert_same_rows(
        refused_df.select("request_seq", "status_code"),
        [
            (request_id, status)
            for request_id, _, status, _ in outcomes
            if status != 200
        ],
    )


def test_incremental_runs_apply_only_new_heal_requests(
    spark, shop, output, stored, tmp_path
):
    def run_with_request(request_id):
        request = (
            request_id,
            at(request_id),
            "shop",
            "type_change",
            "id",
            "INT",
            "BIGINT",
            None,
        )
        write_rows(
            HEAL_REQUESTS, [request], tmp_path / f"requests/{request_id}.parquet"
        )
        heal.heal_contracts(spark, f"{tmp_path}/requests", shop[1], output)
        return sorted(to_tuples(stored("registry", "version", "status")))

    assert run_with_request(5) == [("1.0.0", "DEPRECATED"), ("1.1.0", "ACTIVE")]
    assert run_with_request(5) == [("1.0.0", "DEPRECATED"), ("1.1.0", "ACTIVE")]
    assert run_with_request(6) == [
        ("1.0.0", "DEPRECATED"),
        ("1.1.0", "DEPRECATED"),
        ("1.2.0", "ACTIVE"),
    ]


def test_heals_are_rebased_onto_newer_registry(spark, shop, output, stored, tmp_path):
    requests = [
        (n, at(n), "shop", "type_change", "id", "INT", "BIGINT", None) for n in (5, 6)
    ]
    initial_requests = write_rows(HEAL_REQUESTS, requests[:1], tmp_path / "first")
    heal.heal_contracts(spark, initial_requests, shop[1], output)
    newer_registry = write_rows(
        REGISTRY, [make_contract_row("shop", "2.0.0", id="INT")], tmp_path / "ahead"
    )
    heal.heal_contracts(
        spark,
        write_rows(HEAL_REQUESTS, requests, tmp_path / "all"),
        newer_registry,
        output,
    )
    versions = sorted(to_tuples(stored("registry", "version", "status")))
    assert versions == [
        ("2.0.0", "DEPRECATED"),
        ("2.1.0", "DEPRECATED"),
        ("2.2.0", "ACTIVE"),
    ]


def test_heal_is_reapplied_or_refused_when_base_contract_changes(
    spark, output, stored, tmp_path
):
    request = (1, at(5), "shop", "new_column", "a", None, "INT", None)
    requests = write_rows(HEAL_REQUESTS, [request], tmp_path / "requests")

    def run_with_registry(name, rows):
        registry = write_rows(REGISTRY, rows, tmp_path / name)
        [outcome] = heal.heal_contracts(spark, requests, registry, output).collect()
        [active_contract] = stored("registry").filter("status = 'ACTIVE'").collect()
        field_names = [
            field["name"] for field in json.loads(active_contract.contract_json)
        ]
        return (
            outcome.status_code,
            outcome.version,
            active_contract.version,
            field_names,
        )

    assert run_with_registry("first", [make_contract_row("shop", id="INT")]) == (
        200,
        "1.1.0",
        "1.1.0",
        ["id", "a"],
    )
    rebased = (200, "1.2.0", "1.2.0", ["id", "b", "a"])
    assert (
        run_with_registry(
            "moved", [make_contract_row("shop", "1.1.0", id="INT", b="INT")]
        )
        == rebased
    )
    assert run_with_registry("adopted", to_tuples(stored("registry"))) == rebased
    assert run_with_registry(
        "clash", [make_contract_row("shop", "3.0.0", a="DATE")]
    ) == (409, None, "3.0.0", ["a"])
    assert to_tuples(stored("refused_changes", "reason")) == [("field_exists",)]


def test_resolve_drift_is_idempotent(spark, awkward_folder, output, stored):
    inputs = get_table_locations(
        awkward_folder, tables.DRIFT_MESSAGES, tables.AGENT_REPLIES, REGISTRY
    )
    first_log_df = resolve.resolve_drift(spark, *inputs, output).log_rows.select(
        *DRIFT_LOG.columns
    )
    registry_rows = to_tuples(stored("registry"))
    resolve.resolve_drift(spark, *inputs, output)
    assert_same_rows(DRIFT_LOG.read(spark, f"{output}/drift_log"), first_log_df)
    assert_same_rows(stored("registry"), registry_rows)
    message_ids = {
        row.message_id for row in load_tables(awkward_folder).rows("drift_messages")
    }
    logged_count = first_log_df.select("event_id").distinct().count()
    assert logged_count + stored("unreadable_messages").count() == len(message_ids)


@pytest.mark.parametrize(
    ("module", "step"),
    [(loop, "append_to_log"), (loop, "heal_once"), (heal, "replace_table")],
)
def test_loop_recovers_from_failure_in_any_step(
    spark, shop, output, stored, tmp_path, module, step
):
    def simulate_failure(*_, **__):
        raise InterruptedError

    log = write_rows(DRIFT_LOG, [], tmp_path / "log")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, simulate_failure)
        loop.detect_resolve_heal(spark, *shop, log, output)
    assert not (tmp_path / "output/registry").exists()

    loop.detect_resolve_heal(spark, *shop, log, output)
    assert_same_rows(
        stored("drift_log", "resolution_status"),
        [("AUTO_HEALED",), ("PENDING_APPROVAL",)],
    )
    assert_same_rows(stored("registry", "version"), [("1.0.0",), ("1.1.0",)])
    assert to_tuples(stored("pending_approvals", "field_name", "queue_position")) == [
        ("tag", 1)
    ]
    assert stored("dead_letters").count() == 1


def test_approval_queue_deduplicates_events_across_runs(
    spark, shop, output, stored, tmp_path
):
    log = write_rows(DRIFT_LOG, [], tmp_path / "log")
    for message_id, published_at in enumerate([at(3), at(4), at(4, hour=9)]):
        rows = [delivery(message_id, published_at, "shop", {"id": 0.5})]
        feed = write_rows(FEED, rows, tmp_path / f"{message_id}")
        loop.detect_resolve_heal(spark, feed, shop[1], log, output)
    queue_df = stored("pending_approvals", "queue_position", "detected_at")
    assert_same_rows(queue_df, [(1, at(3)), (2, at(4))])


def test_replay_does_not_report_healed_drift_again(
    spark, shop, output, stored, tmp_path
):
    loop.replay_self_healing(
        spark, *shop, write_rows(DRIFT_LOG, [], tmp_path / "log"), output
    )
    log_df = stored("drift_log", "detected_at", "resolution_status")
    assert to_tuples(log_df) == [(at(3), "AUTO_HEALED")]
    [(contract_json,)] = to_tuples(
        stored("registry").filter("status = 'ACTIVE'").select("contract_json")
    )
    assert [field["name"] for field in json.loads(contract_json)] == ["id", "tag"]


def test_single_day_run_audit_matches_same_day_of_full_run(
    spark, shop, output, tmp_path
):
    log = write_rows(DRIFT_LOG, [], tmp_path / "log")
    day = at(4).date()
    full_run_rows = to_tuples(
        loop.build_run_audit(spark, *shop, log, output).select(
            *tables.RUN_AUDIT.columns
        )
    )
    assert loop.build_run_audit(spark, *shop, log, output, day, day).count() == 3
    assert_same_rows(tables.RUN_AUDIT.read(spark, f"{output}/run_audit"), full_run_rows)
    assert len({row[0] for row in full_run_rows}) == 2
    single_day_df = loop.build_run_audit(spark, *shop, log, f"{output}2", day, day)
    assert_same_rows(
        single_day_df.select(*tables.RUN_AUDIT.columns),
        [r for r in full_run_rows if r[2] == at(4)],
    )


def test_apply_approvals_is_idempotent(spark, awkward_folder, output, stored):
    requests, log = get_table_locations(
        awkward_folder, tables.APPROVAL_REQUESTS, DRIFT_LOG
    )
    expected = compute_expected_rows("apply_approvals", awkward_folder)
    for _ in range(2):
        approve.apply_approvals(spark, requests, log, output)
    assert_same_rows(DRIFT_LOG.read(spark, f"{output}/drift_log"), expected)
    assert_same_rows(
        approve.apply_approvals(spark, requests, f"{output}/drift_log", f"{output}2"),
        expected,
    )
    outcomes = to_tuples(
        compute_expected_rows("approval_request_outcomes", awkward_folder)
    )
    expected_refused = [
        (request_id, status) for request_id, _, status, _ in outcomes if status != 200
    ]
    assert_same_rows(
        stored("refused_requests", "request_id", "status_code"), expected_refused
    )


def test_approved_drift_is_applied_once_and_stays_approved(
    spark, awkward_folder, output, stored
):
    inputs = get_table_locations(
        awkward_folder, tables.APPROVAL_REQUESTS, DRIFT_LOG, REGISTRY
    )
    approve.apply_approved_drift(spark, *inputs, output)
    registry_rows = to_tuples(stored("registry"))
    outcomes_df = approve.apply_approved_drift(spark, *inputs, output)
    assert_same_rows(stored("registry"), registry_rows)
    approved_df = stored("settled_events").filter("resolution_status = 'APPROVED'")
    assert_same_rows(approved_df.select("event_id"), outcomes_df.select("request_key"))


def test_duplicate_vendor_registration_is_refused(
    spark, shop, output, stored, tmp_path
):
    # The email addresses are fictitious.
    body = {
        "vendor_id": "fresh",
        "vendor_name": "Fresh",
        "contact_email": "data@fresh.example",
        "owner_email": "owner@intake.example",
        "fields": [{"name": "id", "field_type": "INT"}],
    }
    rows = [(1, at(5), json.dumps(body)), (2, at(6), json.dumps(body)), (3, at(2), "{")]
    requests = write_rows(tables.REGISTRATION_REQUESTS, rows, tmp_path / "requests")
    onboard.register_vendors(spark, requests, shop[1], output)
    new_vendor_df = stored("registry").filter("vendor_id = 'fresh'")
    [(contract_json, *timestamps)] = to_tuples(
        new_vendor_df.select("contract_json", "created_at", "updated_at")
    )
    assert json.loads(contract_json) == [
        body["fields"][0] | {"nullable": True, "description": ""}
    ]
    assert timestamps == [at(5), at(5)]
    assert_same_rows(
        stored("refused_requests", "reason"),
        [("already_registered",), ("unparseable",)],
    )

    onboard.register_vendors(spark, requests, f"{output}/registry", f"{output}2")
    assert_same_rows(REGISTRY.read(spark, f"{output}2/registry"), stored("registry"))


def test_sync_contract_files_is_idempotent(spark, awkward_folder, output, stored):
    files, registry = get_table_locations(
        awkward_folder, tables.CONTRACT_FILES, REGISTRY
    )
    onboard.sync_contract_files(spark, files, registry, output)
    onboard.sync_contract_files(spark, files, f"{output}/registry", f"{output}2")
    assert_same_rows(REGISTRY.read(spark, f"{output}2/registry"), stored("registry"))
    violations_df = stored("invalid_files", "path", "explode(broken_rules)")
    assert_same_rows(
        violations_df, compute_expected_rows("validate_contract_files", awkward_folder)
    )


def test_contract_files_loaded_from_folder_match_table(
    spark, awkward_folder, output, tmp_path
):
    for file in load_tables(awkward_folder).rows("contract_files"):
        path = tmp_path / "files" / file.path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content.encode())
    loaded_df = onboard.load_contract_files(spark, f"{tmp_path}/files", output)
    expected = compute_expected_rows("load_contract_files", awkward_folder)
    assert_same_rows(loaded_df.drop("path"), [row[1:] for row in expected])


def test_draft_contracts_use_registry_schema(spark, shop, output):
    onboard.draft_contracts(spark, *shop, output)
    [(vendor, _, version, status, contract_json, *_)] = to_tuples(
        REGISTRY.read(spark, f"{output}/draft_contracts")
    )
    assert (vendor, version, status) == ("stranger", "1.0.0", "DRAFT")
    assert json.loads(contract_json) == [
        {"name": "id", "field_type": "INT", "nullable": False, "description": ""}
    ]


def test_rerun_moves_records_between_zones_without_duplicates(
    spark, shop, output, stored, tmp_path
):
    ingest.ingest_records(spark, *shop, output)
    accepted_df = stored("records/zone=accepted", "declared", "undeclared")
    assert_same_rows(
        accepted_df,
        [([("id", "1")], [("tag", '"a"')]), ([("id", "2")], [("tag", '"b"')])],
    )

    strict_registry = write_rows(
        REGISTRY,
        [make_contract_row("shop", id="INT", city="STRING!")],
        tmp_path / "strict",
    )
    ingest.ingest_records(spark, shop[0], strict_registry, output)
    reasons = ["breaks_contract", "breaks_contract", "no_contract", "not_utf8"]
    assert_same_rows(
        stored("records", "message_id", "zone", "reason", "data IS NOT NULL"),
        [
            (message_id, "quarantine", reason, True)
            for message_id, reason in enumerate(reasons, 1)
        ],
    )


def exactly(value):
    """Recursively convert numbers in parsed JSON to ``Decimal`` so they compare by value."""
    if isinstance(value, dict):
        return {key: exactly(member) for key, member in value.items()}
    if isinstance(value, list):
        return [*map(exactly, value)]
    return Decimal(value.text) if isinstance(value, terms.JsonNumber) else value


def test_ingest_preserves_json_literals_verbatim(spark, output, tmp_path):
    literals = [
        "1234567890" * 5,
        "0." + "1234567890" * 5,
        "1e400",
        "7.0",
        "-100.0",
        "0.00000000012345678901234567",
        "9" * 1001,
        r'"\ud800"',
        "[" * 1001 + "]" * 1001,
        '{"inner":[1.00000000000000000001e5]}',
    ]
    payloads = (f'{{"serial": {literal}, "other": {literal}}}' for literal in literals)
    messages = (
        f'{{"vendor_id": "shop", "payload": {payload}}}' for payload in payloads
    )
    rows = [(n, at(3), None, None, text.encode()) for n, text in enumerate(messages)]
    registry = write_rows(
        REGISTRY, [make_contract_row("shop", serial="STRING")], tmp_path / "registry"
    )
    feed = write_rows(FEED, rows, tmp_path / "long")
    records_df = ingest.ingest_records(spark, feed, registry, output)
    assert_same_rows(
        records_df.selectExpr("zone", "declared.serial", "undeclared.other"),
        [("accepted", literal, literal) for literal in literals],
    )


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_backfill_is_lossless_and_idempotent(spark, request, output, tables):
    folder = request.getfixturevalue(tables)
    for _ in range(2):
        inputs = get_table_locations(folder, FEED, REGISTRY, HEAL_REQUESTS)
        records_df = ingest.backfill_records(spark, *inputs, output)
    expected = {
        row[0]: exactly(values)
        for *values, row in iter_backfilled_records(load_tables(folder))
    }
    for message_id, record, set_aside in to_tuples(
        records_df.select("message_id", "record", "set_aside")
    ):
        set_aside = {key: terms.parse(text) for key, text in set_aside}
        assert exactly([terms.parse(record), set_aside]) == expected.pop(message_id)
    assert not expected


def test_replay_after_heal_writes_recovered_records(
    spark, shop, output, stored, tmp_path
):
    strict_registry = write_rows(
        REGISTRY,
        [make_contract_row("shop", id="INT", city="STRING!")],
        tmp_path / "strict",
    )
    request = (1, at(5), "shop", "dropped_column", "city", None, None, None)
    ingest.replay_after_heal(
        spark,
        shop[0],
        strict_registry,
        write_rows(HEAL_REQUESTS, [request], tmp_path / "asked"),
        output,
    )
    source_df = (
        FEED.read(spark, shop[0]).filter("message_id <= 2").select("message_id", "data")
    )
    assert_same_rows(
        stored("recovered_records", "message_id", "data"), source_df.distinct()
    )


def test_routed_messages_are_partitioned_by_subscription(
    spark, awkward_folder, output, stored
):
    resolve.route_messages(spark, tables.DRIFT_MESSAGES.inside(awkward_folder), output)
    high_severity_df = tables.DRIFT_MESSAGES.load(spark, awkward_folder).filter(
        "attributes.severity = 'HIGH'"
    )
    assert_same_rows(
        stored("subscriptions/subscription=high_severity"), high_severity_df.distinct()
    )


def test_mart_overwrites_previous_output(
    spark, sample_folder, awkward_folder, output, stored
):
    for folder in (sample_folder, awkward_folder):
        marts.build_vendor_health(spark, tables.RUN_AUDIT.inside(folder), output)
    assert_same_rows(
        stored("vendor_health"), compute_expected_rows("vendor_health", awkward_folder)
    )


def test_cli_runs_jobs_subscribers_and_queries(
    spark, shop, awkward_folder, output, stored
):
    def run_cli(command):
        cli.run(spark, cli.build_parser().parse_args(command.split()))

    feed, registry = shop
    run_cli(
        f"detect-drift --feed={feed} --registry={registry} --output={output} --last-day=2025-03-03"
    )
    assert to_tuples(stored("events", "day(batch_date)")) == [(3,)]
    run_cli(
        f"stream-dead-letter-rates --feed {feed} --output {output} --until-caught-up"
    )
    assert to_tuples(stored("rates", "deliveries", "dead_count")) == [(3, 1)]
    run_cli(
        f"query drift_log_latest --folder {awkward_folder} --limit 7 --save-to {output}/latest"
    )
    assert stored("latest").count() == 7
