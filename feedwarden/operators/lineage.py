"""Field-level lineage across renames and downstream consumers."""

from pyspark.sql import DataFrame

from feedwarden.functions.drift import affected_field, split_rename_label
from feedwarden.operators.frames import (
    project,
    union_by_name,
    aggregate_by,
    with_columns,
)
from feedwarden.operators.graphs import compute_shortest_path_lengths
from feedwarden.operators.ordering import with_previous
from feedwarden.operators.skew import skew_aware_join
from feedwarden.scratch import materialize


def build_rename_lineage(drift_log: DataFrame) -> DataFrame:
    """Resolve each accepted rename to its chain's ``final_name`` and the number of ``hops``.

    Each rename is first linked to its successor. Pointer jumping then extends every unresolved
    chain to the current end of its successor's chain, doubling the distance covered per pass.
    """
    chains = _with_successor(_get_accepted_renames(drift_log))
    while not (unresolved := chains.filter("next_name IS NOT NULL")).isEmpty():
        successors = project(
            chains,
            "vendor_id",
            rest="struct(final_name, hops, next_name)",
            final_name="old_name",
            next_name="new_name",
        )
        join_keys = ["vendor_id", "final_name", "next_name"]
        extended = with_columns(
            skew_aware_join(
                unresolved, successors, join_keys, spread_by="old_name, new_name"
            ),
            final_name="rest.final_name",
            hops="hops + rest.hops",
            next_name="rest.next_name",
        )
        chains = materialize(
            union_by_name([chains.filter("next_name IS NULL"), extended.drop("rest")])
        )
    return chains.select(
        "vendor_id", "old_name", "new_name", "renamed_at", "final_name", "hops"
    )


def _get_accepted_renames(drift_log: DataFrame) -> DataFrame:
    accepted = drift_log.filter(
        "drift_type = 'column_rename' AND resolution_status IN ('APPROVED', 'AUTO_HEALED')"
    )
    return aggregate_by(
        with_columns(accepted, names=split_rename_label("field_name")).filter(
            "names IS NOT NULL"
        ),
        ["vendor_id", "names[0] AS old_name", "names[1] AS new_name"],
        renamed_at="min(detected_at)",
    )


def _with_successor(renames: DataFrame) -> DataFrame:
    """Add ``next_name``, the target of the first strictly later rename of ``new_name``."""
    incoming_renames = with_columns(renames, final_name="new_name", hops="1")
    outgoing_renames = aggregate_by(
        renames,
        ["vendor_id", "old_name AS final_name", "renamed_at"],
        leads_to="min(new_name)",
    )
    latest_first = ["-unix_micros(renamed_at)", "leads_to", "old_name"]
    timeline = with_previous(
        union_by_name([incoming_renames, outgoing_renames]),
        ["vendor_id", "final_name"],
        latest_first,
        "leads_to",
        "next_name",
    )
    return materialize(timeline.filter("leads_to IS NULL").drop("leads_to"))


def compute_downstream_impact(
    drift_log: DataFrame, consumer_fields: DataFrame
) -> DataFrame:
    """Return the consumers affected by each pending breaking change, with the minimum hop count."""
    pending = drift_log.filter(
        "resolution_status = 'PENDING_APPROVAL'"
        " AND drift_type IN ('dropped_column', 'type_change', 'column_rename')"
    )
    changed_field = _field_struct(
        "vendor_id", affected_field("drift_type", "field_name")
    )
    dependency_edges = project(
        consumer_fields,
        source=_field_struct("source_id", "source_field"),
        target=_field_struct("consumer_id", "output_field"),
    )
    return aggregate_by(
        compute_shortest_path_lengths(
            project(pending, start=changed_field).distinct(), dependency_edges
        ),
        [
            "start.owner AS vendor_id",
            "start.name AS field_name",
            "node.owner AS consumer_id",
        ],
        hops="min(hops)",
    )


def _field_struct(owner: str, name: str) -> str:
    return f"struct({owner} AS owner, {name} AS name)"
