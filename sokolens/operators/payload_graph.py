"""Resolve the references within a payload. This is the only step that runs in Python for each page.

A payload is a flat JSON array in which integers inside objects and lists reference other slots by index.
Reference chains have no depth limit and may be cyclic, and Spark expressions can't recurse. This module is
pickled by value for the executors, so it imports nothing from the rest of the package.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

# References that resolve to a constant regardless of their slot's contents, and the tags of lists that
# only wrap their second element.
SENTINELS = {12: False, 17: None, 32: True}
WRAPPER_TAGS = ("ShallowReactive", "Reactive", "Ref", "ShallowRef", "Raw")

TEXT_FIELDS = (
    "title",
    "url",
    "region_name",
    "region_parent_name",
    "short_description",
    "description",
)
USED_FIELDS = ("guid", "slug", "price_obj", "attrs", *TEXT_FIELDS)


class _CycleError(Exception):
    """Raised when a reference leads back to a slot that is still being resolved."""


class _PayloadResolver:
    """Resolves slots iteratively with memoization, so the work is linear in the payload size."""

    def __init__(self, slots: list):
        self.slots = slots
        self.values = {
            idx: slot
            for idx, slot in enumerate(slots)
            if type(slot) not in (dict, list)
        } | SENTINELS
        self.entered: set[int] = set()

    def resolve(self, item):
        if type(item) is not int:
            return item
        if item not in self.values and 0 <= item < len(self.slots):
            self._resolve_slot(item)
        return self.values.get(item, item)

    def _resolve_slot(self, start: int) -> None:
        stack = [self._enter(start)]
        lookup = self.values.get
        while stack:
            idx, is_wrapper, children = stack[-1]
            for child in children:
                if (
                    type(child) is int
                    and child not in self.values
                    and 0 <= child < len(self.slots)
                ):
                    stack.append(self._enter(child))
                    break
            else:
                slot = self.slots[stack.pop()[0]]
                if type(slot) is dict:
                    value = {
                        key: lookup(item, item) if type(item) is int else item
                        for key, item in slot.items()
                    }
                elif is_wrapper:
                    value = self.resolve(slot[1]) if len(slot) > 1 else None
                else:
                    value = [
                        lookup(item, item) if type(item) is int else item
                        for item in slot
                    ]
                self.values[idx] = value

    def _enter(self, idx: int):
        # A visited but unresolved slot is either on the current stack or leads to a known cycle.
        if idx in self.entered:
            raise _CycleError
        self.entered.add(idx)
        slot = self.slots[idx]
        is_wrapper = type(slot) is list and bool(slot) and slot[0] in WRAPPER_TAGS
        children = (
            slot.values() if type(slot) is dict else slot[1:2] if is_wrapper else slot
        )
        return idx, is_wrapper, iter(children)


def _text(value) -> str | None:
    if type(value) is not str:
        return None
    # JSON strings can contain lone surrogates, which UTF-8 can't encode.
    return value if value.isascii() else value.encode(errors="replace").decode()


def _text_or_number(value) -> str | None:
    if type(value) is float and math.isfinite(value):
        return format(Decimal(repr(value)), "f")
    return str(value) if type(value) is int else _text(value)


def _typed_advert(fields: dict) -> dict:
    price = fields["price_obj"] if type(fields["price_obj"]) is dict else {}
    advert = {name: _text(fields[name]) for name in TEXT_FIELDS}
    advert["guid"], advert["slug"] = _text_or_number(fields["guid"]), _text_or_number(
        fields["slug"]
    )
    advert["price_value"], advert["price_view"] = _text_or_number(
        price.get("value")
    ), _text(price.get("view"))
    if type(fields["attrs"]) is list:
        advert["attr_values"] = [
            _text(item.get("value")) for item in fields["attrs"] if type(item) is dict
        ]
    return advert


def decode_payload(payload: str | None) -> dict:
    """Return the `slots` of all adverts and the decoded `adverts` in slot order.

    Adverts whose references lead into a cycle are omitted from `adverts`.
    For a missing or unparseable payload, `adverts` is empty and `slots` is None.
    """
    try:
        resolver = _PayloadResolver(json.loads(payload or ""))
    except (ValueError, RecursionError):
        return {"slots": None, "adverts": []}
    slots = [
        idx
        for idx, slot in enumerate(resolver.slots)
        if type(slot) is dict and "guid" in slot and "title" in slot
    ]
    adverts = []
    for idx in slots:
        try:
            fields = dict(
                zip(
                    USED_FIELDS,
                    map(resolver.resolve, map(resolver.slots[idx].get, USED_FIELDS)),
                )
            )
        except _CycleError:
            continue
        adverts.append(_typed_advert(fields) | {"slot": idx})
    return {"slots": slots, "adverts": adverts}
