"""Mapping parsing, sorting and up-front checks (no Spark)."""

import pyarrow.parquet as pq
import pytest

from remodel.actions import Mapping, MappingError, validate_body


def test_stable_sort_missing_order_is_position():
    m = Mapping.from_json({"systemType": "deploy", "actions": [
        {"order": 4, "type": "ci", "action": "update", "properties": {"oldValue": "d", "newValue": "x"}},
        {"order": 1, "type": "ci", "action": "update", "properties": {"oldValue": "a", "newValue": "x"}},
        {"order": 5, "type": "ci", "action": "update", "properties": {"oldValue": "e", "newValue": "x"}},
        {"type": "ci", "action": "update", "properties": {"oldValue": "p4", "newValue": "x"}},
        {"order": 4, "type": "ci", "action": "update", "properties": {"oldValue": "d2", "newValue": "x"}},
    ]})
    assert [a.arg("oldValue") for a in m.actions] == ["a", "d", "p4", "d2", "e"]
    assert [a.step for a in m.actions] == [1, 2, 3, 4, 5]


def test_enum_words_ignore_case_keys_do_not():
    m = Mapping.from_json({"systemType": "Deploy", "actions": [
        {"type": "CI", "action": "Update", "properties": {"oldValue": "a", "newValue": "b"}}]})
    assert m.system_type == "deploy" and m.check()
    bad = Mapping.from_json({"systemType": "deploy", "actions": [
        {"type": "ci", "action": "update", "properties": {"OldValue": "a", "newValue": "b"}}]})
    with pytest.raises(MappingError):
        bad.check()


def test_last_action_missing_argument_fails_before_any_job():
    m = Mapping.from_json({"systemType": "deploy", "actions": [
        {"type": "ci", "action": "update", "properties": {"oldValue": "a", "newValue": "b"}},
        {"type": "ci", "action": "copy", "properties": {"oldValue": "b", "newValue": "c"}}]})
    with pytest.raises(MappingError) as err:
        m.check()
    assert err.value.step == 2


@pytest.mark.parametrize("props", [
    {"ciName": "t", "propertyName": "p"},
    {"ciName": "t", "propertyName": "p", "integer_value": "3.5"},
    {"ciName": "t", "propertyName": "p", "date_value": "2026-07-02T25:30:00"},
])
def test_bad_property_constants(props):
    m = Mapping.from_json({"systemType": "deploy", "actions": [
        {"type": "ci_property", "action": "create", "properties": props}]})
    with pytest.raises(MappingError):
        m.check()


def test_task_action_needs_parent_and_edits_checked():
    base = {"systemType": "release", "actions": [
        {"type": "task", "action": "update", "properties": {"oldValue": "a", "newValue": "b"}}]}
    assert validate_body(__import__("json").dumps(base)) == (1, 1)
    ok = {"systemType": "release", "actions": [
        {"type": "task", "action": "update",
         "properties": {"oldValue": "a", "newValue": "b", "taskParentType": "pythonScript"},
         "contentActions": [{"action": "updateValue", "order": 1,
                             "properties": {"name": "labels", "newValue": " ",
                                            "valueDataType": "list_of_string_value"}}]}]}
    assert validate_body(__import__("json").dumps(ok)) == (1, None)


def test_task_update_not_allowed_for_deploy():
    m = Mapping.from_json({"systemType": "deploy", "actions": [
        {"type": "task", "action": "update",
         "properties": {"oldValue": "a", "newValue": "b", "taskParentType": "pythonScript"}}]})
    with pytest.raises(MappingError):
        m.check()


def test_stored_mappings(sf):
    rows = pq.read_table(f"{sf}/mapping_files.parquet").to_pylist()
    got = {r["mapping_id"]: validate_body(r["body"], r["system_type"]) for r in rows}
    # Every mapping must have actions; the broken ones fail at a definite step.
    assert all(n > 0 for n, _ in got.values())
    bad = {k: step for k, (_, step) in got.items() if step is not None}
    assert bad  # the export ships deliberately invalid mappings
    for k, step in bad.items():
        assert 1 <= step <= got[k][0]
