"""Tests for the streaming loader across multiple batches, failures and restarts."""

import logging

import pytest
from tests.support.tables import messages, view
from viewmart.functions.agent_families import BUILT_IN_RULES
from viewmart.functions.agents import AgentRules
from viewmart.operators.events import LOG_ORDER, extract_message_views
from viewmart.operators.skew import HotKeys, merge_hot_keys
from viewmart.operators.star import build_star
from viewmart.schemas import EVENT_FIELDS, FACT_TABLE, EventSchema
from viewmart.sinks.warehouse import FolderWarehouse

NO_RULES = AgentRules(browser=(), os=())


class SpyWarehouse(FolderWarehouse):
    """Warehouse that records writes and optionally raises after publishing to a given table."""

    def __init__(self, spark, path, fail_after=None):
        super().__init__(spark, path)
        self.writes = []
        self._fail_after = fail_after

    def publish(self, name, change):
        super().publish(name, change)
        if change.added:
            self.writes.append((change.batch.number, name))
        if name == self._fail_after:
            raise RuntimeError("planned failure")


def read_stored_facts(warehouse):
    return warehouse.read(FACT_TABLE).select("batch_no", "_id", "offset")


def test_keys_hot_in_few_batches_are_not_salted():
    batches = [HotKeys({-1: 8, hour: 4}, []) for hour in range(9)] + [HotKeys({}, [])]
    assert merge_hot_keys(batches).parts == {-1: 8}
    assert merge_hot_keys(batches[:1]) == batches[0]


def test_event_schema_rejects_missing_fact_fields():
    with pytest.raises(ValueError, match="ip should be string but is missing"):
        EventSchema(
            {name: dtype for name, dtype in EVENT_FIELDS.items() if name != "ip"}
        )
    with pytest.raises(ValueError, match="depth must be an event field"):
        EventSchema(added=["depth"])


def test_star_schema_plans_use_no_python_udfs(spark, capsys):
    views = extract_message_views(messages(spark, [view("a")]))
    for table in build_star(views, BUILT_IN_RULES, LOG_ORDER).values():
        table.explain()
    plans = capsys.readouterr().out
    assert "Python" not in plans and "Arrow" not in plans
    assert "row_number(), 1, Partial" in plans
