"""CLI with one subcommand per job and per subscriber, plus ``query`` for named queries.

Options and help text are generated from each job's signature and docstring.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from feedwarden.jobs import approve, detect, heal, ingest, loop, marts, onboard, resolve
from feedwarden.jobs.shared_registry import maintain_registry
from feedwarden.operators.adviser import Model
from feedwarden.plans import get_named_queries
from feedwarden.session import build_session
from feedwarden.streaming.archiver import FeedArchiver
from feedwarden.streaming.detector import DriftDetector
from feedwarden.streaming.feed_watchers import (
    DeadLetterRates,
    SchemaCatalog,
    WindowedSchema,
)
from feedwarden.streaming.heal_loop import HealLoop
from feedwarden.streaming.live_log import ApprovalApplier, SharedDriftLog
from feedwarden.streaming.resolvers import DriftResolver, RuleResolver
from feedwarden.streaming.subscriber import Pacing
from feedwarden.streaming.topic_watchers import DriftAlertSubscriber, ReplyTimeouts

JOBS = {
    "detect-drift": detect.detect_drift,
    "resolve-drift": resolve.resolve_drift,
    "ask-model": resolve.ask_model,
    "route-messages": resolve.route_messages,
    "heal-contracts": heal.heal_contracts,
    "maintain-registry": maintain_registry,
    "apply-approvals": approve.apply_approvals,
    "apply-approved-drift": approve.apply_approved_drift,
    "register-vendors": onboard.register_vendors,
    "load-contract-files": onboard.load_contract_files,
    "sync-contract-files": onboard.sync_contract_files,
    "draft-contracts": onboard.draft_contracts,
    "detect-resolve-heal": loop.detect_resolve_heal,
    "replay-self-healing": loop.replay_self_healing,
    "build-run-audit": loop.build_run_audit,
    "ingest-records": ingest.ingest_records,
    "quarantine-dead-letters": ingest.quarantine_dead_letters,
    "replay-after-heal": ingest.replay_after_heal,
    "backfill-records": ingest.backfill_records,
    "build-vendor-health": marts.build_vendor_health,
    "train-auto-heal-model": marts.train_auto_heal_model,
    "train-approval-model": marts.train_approval_model,
    "score-pending-approvals": marts.score_pending_approvals,
}

SUBSCRIBERS = {
    "stream-detect-drift": DriftDetector,
    "stream-resolve-drift": DriftResolver,
    "stream-decide-by-rules": RuleResolver,
    "stream-apply-approvals": ApprovalApplier,
    "stream-heal-loop": HealLoop,
    "stream-shared-drift-log": SharedDriftLog,
    "stream-schema-catalog": SchemaCatalog,
    "stream-windowed-schema": WindowedSchema,
    "stream-dead-letter-rates": DeadLetterRates,
    "stream-dedup-messages": FeedArchiver,
    "stream-drift-alerts": DriftAlertSubscriber,
    "stream-reply-timeouts": ReplyTimeouts,
}

# argparse settings by parameter annotation; any other type is passed through as a string.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N", "help": "default: %(default)s"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Model: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("feedwarden").setLevel(logging.INFO)
    with build_session(f"feedwarden {args.command}") as spark:
        run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedwarden", description="Schema drift on vendor feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    for name, subscriber in SUBSCRIBERS.items():
        _add_command(subparsers, name, subscriber, Pacing)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, query_fn in get_named_queries().items():
        subparser = _add_command(query_subparsers, name, query_fn)
        subparser.add_argument(
            "--save-to", help="a new Parquet folder; else the first rows are shown"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Dispatch a parsed command to its job, subscriber or named query."""

    def get_kwargs(target: Callable) -> dict:
        return {name: getattr(args, name) for name in _get_cli_parameters(target)}

    if job := JOBS.get(args.command):
        job(spark, **get_kwargs(job))
    elif subscriber := SUBSCRIBERS.get(args.command):
        subscriber(spark, **get_kwargs(subscriber)).run(Pacing(**get_kwargs(Pacing)))
    else:
        query_fn = get_named_queries()[args.query]
        result_df = query_fn(spark, **get_kwargs(query_fn))
        if args.save_to:
            result_df.write.parquet(args.save_to)
        else:
            result_df.show(truncate=60)


def _add_command(subparsers, name: str, *targets: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(targets[0])
    subparser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    for target in targets:
        for parameter in _get_cli_parameters(target).values():
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {}),
            )
    return subparser


def _get_cli_parameters(target: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(target).parameters
    return {
        name: parameter for name, parameter in parameters.items() if name != "spark"
    }
