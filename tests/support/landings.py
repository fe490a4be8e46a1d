"""Minimal landing sinks for tests that only check which offsets were written."""

from __future__ import annotations

from landfall.config.types import declare_field
from landfall.operators.layouts import DeclaredLayout, ProjectionLayout
from landfall.sinks.table import Table
from landfall.streaming.landing import LandingSink
from tests.support.tables import to_tuples

PARTITION = ("events", 0)
# Synthetic truncated payload.
MALFORMED_JSON = b'{"n":'


def plain(table: Table, **options) -> LandingSink:
    return LandingSink(table, ProjectionLayout("msg_offset"), "writer", **options)


def checked(table: Table, **options) -> LandingSink:
    fields = [
        declare_field("msg_offset", "int64", record_part="kafka_offset"),
        declare_field("n", "int32"),
    ]
    return LandingSink(table, DeclaredLayout(fields), "writer", **options)


def read_offsets(table: Table) -> list[int]:
    return sorted(offset for (offset,) in to_tuples(table.read().select("msg_offset")))
