"""Slow, pure-Python reference parser for stored pages, used to verify the Spark jobs."""

from __future__ import annotations

import json
from html.parser import HTMLParser

import pyarrow as pa

from sokolens import schemas
from sokolens.operators.payload_graph import SENTINELS, USED_FIELDS, WRAPPER_TAGS
from tests.compare import sql_result
from tests.samples import make_arrow_table, make_timestamp


class _ScriptExtractor(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.texts: list[str] = []
        self.feed(html)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem == "script":
            self.texts.append(data)


def _try_parse_json(text: str) -> list | None:
    try:
        return json.loads(text)
    except ValueError:
        return None


def extract_payload(html: str | None) -> str | None:
    scripts = _ScriptExtractor(html or "").texts
    return next(
        (
            text
            for text in scripts
            if text[0] == "[" and "adverts_list" in text and _try_parse_json(text)
        ),
        None,
    )


def _resolve_acyclic_slots(slots: list) -> dict:
    """Resolve every slot that does not lead to a reference cycle, iterating to a fixed point."""
    resolved = dict(SENTINELS)
    while True:
        previous_count = len(resolved)
        for index, slot in enumerate(slots):
            try:
                match slot:
                    case dict():
                        value = {
                            key: _resolve_member(member, slots, resolved)
                            for key, member in slot.items()
                        }
                    case [tag, *rest] if tag in WRAPPER_TAGS:
                        value = _resolve_member([*rest, None][0], slots, resolved)
                    case list():
                        value = [
                            _resolve_member(member, slots, resolved) for member in slot
                        ]
                    case _:
                        value = slot
            except KeyError:
                continue
            resolved.setdefault(index, value)
        if len(resolved) == previous_count:
            return resolved


def _resolve_member(member, slots: list, resolved: dict):
    is_pointer = type(member) is int and (
        member in SENTINELS or member in range(len(slots))
    )
    return resolved[member] if is_pointer else member


def _stringify_if_type(value, *allowed_types: type) -> str | None:
    return str(value) if type(value) in allowed_types else None


def parse_adverts(html: str | None) -> list[dict]:
    """Parse a page's adverts into the fields that follow `capture_id` in the `resolve_adverts` output."""
    slots = json.loads(extract_payload(html) or "[]")
    resolved = _resolve_acyclic_slots(slots)
    adverts = []
    for index, slot in enumerate(slots):
        if not (isinstance(slot, dict) and {"guid", "title"} <= slot.keys()):
            continue
        try:
            fields = {
                name: _resolve_member(slot.get(name), slots, resolved)
                for name in USED_FIELDS
            }
        except KeyError:
            continue
        price = fields["price_obj"] if isinstance(fields["price_obj"], dict) else {}
        attrs = fields["attrs"] if isinstance(fields["attrs"], list) else None
        adverts.append(
            {"slot": index}
            | {
                name: _stringify_if_type(fields[name], str, int, float)
                for name in ("guid", "slug")
            }
            | {name: _stringify_if_type(fields[name], str) for name in ("title", "url")}
            | {
                "price_value": _stringify_if_type(price.get("value"), str, int, float),
                "price_view": _stringify_if_type(price.get("view"), str),
            }
            | {
                name: _stringify_if_type(fields[name], str)
                for name in ("region_name", "region_parent_name")
            }
            | {
                "attr_values": attrs
                and [
                    _stringify_if_type(item.get("value"), str)
                    for item in attrs
                    if isinstance(item, dict)
                ]
            }
            | {
                name: _stringify_if_type(fields[name], str)
                for name in ("short_description", "description")
            }
        )
    return adverts


def build_scraped_listings(captures: pa.Table) -> list[dict]:
    """Return the listings from all runs as they would be read back from the staging CSV."""
    selected_capture_ids = set(
        sql_result("select_captures", page_captures=captures)["capture_id"].to_pylist()
    )
    advert_rows = [
        capture | advert
        for capture in captures.to_pylist()
        if capture["capture_id"] in selected_capture_ids
        for advert in parse_adverts(capture["html"])
    ]
    for row_id, advert in enumerate(advert_rows):
        advert["advert_row_id"] = row_id
        advert["price_obj"] = {
            "value": advert["price_value"],
            "view": advert["price_view"],
        }
        advert["attrs"] = [{"value": value} for value in advert["attr_values"] or []]
    adverts = make_arrow_table(schemas.ADVERT, advert_rows)
    deduplicated_row_ids = set(
        sql_result("dedupe_first_seen", adverts=adverts)["advert_row_id"].to_pylist()
    )
    return [
        {
            name: None if listing[name] == "" else listing[name]
            for name in schemas.LISTING
        }
        for listing in sql_result("adverts_to_listings", adverts=adverts).to_pylist()
        if listing["advert_row_id"] in deduplicated_row_ids
    ]


def build_expected_raw_table(history: pa.Table, captures: pa.Table) -> pa.Table:
    """Return the expected raw table after each crawl run overwrites its (date, category) snapshot."""
    run_keys = {
        (capture["fetched_at"].date(), capture["category"])
        for capture in captures.to_pylist()
    }
    retained_rows = [
        row
        for row in history.to_pylist()
        if (row["scrape_date"], row["category"]) not in run_keys
    ]
    new_rows = [
        listing | {"loaded_at": make_timestamp(1)}
        for listing in build_scraped_listings(captures)
    ]
    return make_arrow_table(schemas.RAW_LISTING, retained_rows + new_rows)
