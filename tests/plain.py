"""Unoptimised Python reference implementations for job logic that SQL cannot express."""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections.abc import Hashable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Context
from batchstar.schemas import FEED_FIELDS, MONEY

_EXACT_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


def reference_record_hash(record: tuple, batch_date: date) -> str:
    def format_value(value: object, data_type: str) -> str:
        if value is None:
            return "NaT" if data_type == "date" else "nan"
        return format(value.normalize() + 0, "f") if data_type == MONEY else str(value)

    text = "|".join([*map(format_value, record, FEED_FIELDS.values()), str(batch_date)])
    return hashlib.sha256(text.encode()).hexdigest()


def parse_csv(content: str) -> list[list[str]]:
    """Parse CSV content into rows, including the header, skipping any BOM and empty lines."""
    buffer = io.StringIO(content.removeprefix("\ufeff"), newline="")
    return [row for row in csv.reader(buffer) if row]


def find_connected_components(
    groups: Iterable[Iterable[Hashable]],
) -> dict[Hashable, frozenset]:
    """Merge overlapping groups and map each member to its connected component."""
    component_by_member: dict[Hashable, frozenset] = {}
    for group in groups:
        merged = frozenset().union(
            *[component_by_member.get(member, {member}) for member in group]
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return component_by_member


def within_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
