"""Extract the JSON state that the site embeds in each page and decode its adverts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sokolens import rules
from sokolens.operators import payload_graph
from sokolens.operators.payload_graph import decode_payload

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(payload_graph)

# Also matches comments and unclosed tags or scripts, so that the scan skips them in a single pass.
_SCRIPT_PATTERN = r"""(?isx)
    <(?: !-- .*? (?: --> | \z )
       | script (?=[\s/>]) (?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+ >?
         (?: ( (?: [^<]++ | <(?!/script[\s/>]) )*+ ) </script | .* ) )
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ARROW_ADVERTS = pa.list_(
    pa.struct(
        {
            "slot": pa.int32(),
            "guid": pa.string(),
            "slug": pa.string(),
            "title": pa.string(),
            "url": pa.string(),
            "price_value": pa.string(),
            "price_view": pa.string(),
            "region_name": pa.string(),
            "region_parent_name": pa.string(),
            "attr_values": pa.list_(pa.string()),
            "short_description": pa.string(),
            "description": pa.string(),
        }
    )
)
_ARROW_PAGE = pa.struct({"slots": pa.list_(pa.int32()), "adverts": _ARROW_ADVERTS})
DECODED_ADVERTS = from_arrow_type(_ARROW_ADVERTS)

# As Python objects, adverts are several times their payload's size, so flush after this many payload characters.
MAX_CHARS_PER_BATCH = 250_000
# A worker also holds its input batch in memory, which by default can contain 10,000 pages.
DECODING_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _slot_count(script: Column) -> Column:
    """Return the length of a JSON array, or null if the text isn't a valid JSON array.

    Spark's JSON functions ignore trailing content after the first value. To detect it, the text is wrapped as
    the first field of an object whose second field, a checksum, is reached only if the entire text is valid.
    """
    checksum = F.xxhash64(script)
    wrapped_json = F.concat(
        F.lit('{"slots":'),
        script,
        F.lit(',"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.array(
        F.from_json(wrapped_json, "slots array<string>, seal bigint", _STRICT_JSON)
    )
    return F.transform(
        parsed,
        lambda wrapper: F.when(
            wrapper["seal"] == checksum, F.array_size(wrapper["slots"])
        ),
    )[0]


def _payloads(html: Column | str) -> Column:
    """Return an array holding the page's first valid payload and its slot count; empty or null if there is none."""
    scripts = F.regexp_extract_all(html, F.lit(_SCRIPT_PATTERN), 1)
    matches = F.filter(
        scripts, lambda text: text.startswith("[") & text.contains(rules.PAYLOAD_MARKER)
    )
    parsed = F.transform(
        matches,
        lambda text: F.struct(
            text.alias("payload"), _slot_count(text).alias("slot_count")
        ),
    )
    return F.slice(
        F.filter(parsed, lambda script: script["slot_count"].isNotNull()), 1, 1
    )


def with_payload(pages: DataFrame) -> DataFrame:
    """Replace `html` with `payload` and `slot_count`, which are null for a page without a payload."""
    return pages.select("*", F.inline_outer(_payloads("html"))).drop("html")


def extract_payloads(captures: DataFrame) -> DataFrame:
    """Extract each capture's first script that starts with `[`, contains the payload marker and is valid JSON."""
    return captures.select("capture_id", F.inline(_payloads("html")))


def advert_slots(payload: Column | str) -> Column:
    """Return the `slot` and `keys` of each top-level object that has a guid and a title."""
    # Slots are parsed as text, with string values unquoted. Prefix strings that start with a brace
    # so that they aren't mistaken for objects.
    for open_brace in ("{", r"\u007b", r"\u007B"):
        payload = F.replace(payload, F.lit(f'"{open_brace}'), F.lit(f'"_{open_brace}'))

    def extract_keys(text: Column, idx: Column) -> Column:
        may_be_advert = text.startswith("{") & (
            text.contains('"guid"') | text.contains(r"\u00")
        )
        return F.struct(
            idx.alias("slot"),
            F.when(may_be_advert, F.json_object_keys(text)).alias("keys"),
        )

    def is_advert(slot: Column) -> Column:
        return F.array_contains(slot["keys"], "guid") & F.array_contains(
            slot["keys"], "title"
        )

    return F.filter(
        F.transform(F.from_json(payload, "array<string>", _STRICT_JSON), extract_keys),
        is_advert,
    )


def explode_adverts(payloads_df: DataFrame) -> DataFrame:
    """Explode each payload into one row per advert object, numbered from 1 in page order."""
    exploded_df = payloads_df.select(
        "capture_id", F.posexplode(advert_slots("payload")).alias("place", "advert")
    )
    return exploded_df.selectExpr(
        "capture_id",
        "advert.slot",
        "place + 1 AS advert_num",
        "size(array_distinct(advert.keys)) AS field_count",
    )


def _decoded(payload: Column | str) -> Column:
    """Apply `decode_payload` in a batched Arrow UDF and return the result as a struct."""

    @F.arrow_udf(from_arrow_type(_ARROW_PAGE))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages, char_count = [], 0
            for value in batch:
                if char_count >= MAX_CHARS_PER_BATCH:
                    yield pa.array(pages, _ARROW_PAGE)
                    pages, char_count = [], 0
                text = value.as_py() or ""
                pages.append(decode_payload(text))
                char_count += len(text)
            yield pa.array(pages, _ARROW_PAGE)

    return decode(payload)


def decoded_adverts(payload: Column | str) -> Column:
    """Return an array of the payload's adverts with their references resolved."""
    return _decoded(payload)["adverts"]


def with_adverts(pages: DataFrame) -> DataFrame:
    """Add the decoded `adverts` of each `payload`, and the `slots` of all its adverts, decodable or not.

    Both come from a single parse. A payload is reparsed for its slots only if the decoder can't read it.
    """
    slots = F.coalesce("_decoded.slots", advert_slots("payload")["slot"])
    decoded_df = pages.withColumn("_decoded", _decoded("payload"))
    return decoded_df.select(*pages.columns, slots.alias("slots"), "_decoded.adverts")


def resolve_adverts(payloads_df: DataFrame) -> DataFrame:
    """Return one row of typed fields per advert. Undecodable adverts are dropped without affecting the others."""
    return payloads_df.select("capture_id", F.inline(decoded_adverts("payload")))
