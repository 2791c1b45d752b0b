"""Test validation and version bumps for individual contract changes."""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.operators.contract_editor import STATUS_BY_OUTCOME, ContractEditor
from tests.brute_force.contracts import ContractHealer, with_defaults


def field(name, field_type="INT", nullable=True):
    return {
        "name": name,
        "field_type": field_type,
        "nullable": nullable,
        "description": f"about {name}",
    }


def test_applied_changes_accumulate_and_rejected_changes_are_noops():
    editor = ContractEditor("1.2.5", [field("a", nullable=False), field("b", "STRING")])
    steps = [
        (("type_change", "a", "BIGINT"), "applied", "1.3.0"),
        (("new_column", "z", "INT"), "applied", "1.4.0"),
        (("new_column", "z", "INT"), "field_exists", "1.4.0"),
        (("column_rename", "b → bb", "INT"), "applied", "2.0.0"),
        (("dropped_column", "nope", None), "field_not_found", "2.0.0"),
        (("dropped_column", "z", None), "applied", "3.0.0"),
        (("new_column", "badName", "INT"), "bad_name", "3.0.0"),
        (("column_rename", "a → bb", None), "repeated_name", "3.0.0"),
        (("column_rename", "a -> c", None), "malformed_rename", "3.0.0"),
        (("type_change", "a", None), "missing_new_type", "3.0.0"),
    ]
    for request, outcome, version in steps:
        assert (editor.apply(*request), editor.version) == (outcome, version)
    renamed = field("b", "STRING") | {"name": "bb", "former_names": ["b"]}
    assert editor.fields == [field("a", "BIGINT", False), renamed]


@pytest.mark.parametrize(
    ("version", "fields", "outcome"),
    [
        ("1.0.0", [field("a")], "no_fields_left"),
        ("1.0", [field("a"), field("b")], "malformed_version"),
        (None, [field("a"), field("b")], "malformed_version"),
        ("1.0.0", None, "corrupt_contract"),
        ("1.0.0", [field("a"), field("b"), field("b")], "repeated_name"),
        ("1.0.0", [field("a"), field("b"), field("a")], "applied"),
    ],
)
def test_dropping_a_field(version, fields, outcome):
    assert ContractEditor(version, fields).apply("dropped_column", "a", None) == outcome


NAMES = st.sampled_from(["a", "b", "c", "Bad"])
NEW_TYPES = st.sampled_from(["STRING", "DATE", None])
EDITS = st.tuples(
    st.sampled_from(["type_change", "new_column", "dropped_column"]), NAMES, NEW_TYPES
)
RENAMES = st.tuples(
    st.just("column_rename"), st.tuples(NAMES, NAMES).map(" → ".join), NEW_TYPES
)


@settings(max_examples=500, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=4), st.lists(EDITS | RENAMES)
)
def test_editor_matches_brute_force_reference(names, requests):
    fields = [field(name, nullable=index % 2 == 0) for index, name in enumerate(names)]
    editor = ContractEditor("1.0.0", fields)
    healer = ContractHealer(SimpleNamespace(active_rows={}))
    reference = healer.contracts["v"] = SimpleNamespace(version="1.0.0", entries=fields)
    for drift_type, name, new_type in requests:
        request = SimpleNamespace(
            drift_type=drift_type, field_name=name, old_type=None, new_type=new_type
        )
        status, _ = healer.apply("v", request)
        assert STATUS_BY_OUTCOME[editor.apply(drift_type, name, new_type)] == status
    assert editor.version == reference.version
    assert list(map(with_defaults, editor.fields)) == list(
        map(with_defaults, reference.entries)
    )
