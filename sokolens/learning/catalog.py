"""A catalog of car and phone models, learnt from titles.

1. Classify each word as a name or a stop word by its usual position: model names follow their make,
   while colours and "quick sale" appear elsewhere and with every make.
2. Parse each title into make and model, skipping the stop words. This also discovers makes that
   are not in the known lists.
3. Correct an unknown make to one within one edit that is unambiguous or shares a model with it,
   and merge a rare model into a common model of the same make within one edit.

Every car and phone advert is counted in exactly one row: a miscategorised one in its model's most
common category, and one with no car or phone model in its category's `UNRESOLVED` row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.numbers import sum_or_zero
from sokolens.functions.prices import has_real_price
from sokolens.functions.text import WORD_CHARACTERS, title_case
from sokolens.operators.quantiles import (
    listing_count,
    price_quantile,
    rank_price_counts,
    count_by_price,
)
from sokolens.operators.skew import SALT_BUCKETS, salted_join, with_group_aggregates
from sokolens.session import materialize

# Maps make and brand spellings in titles to their canonical catalog names.
MAKES = (
    rules.EXTENDED_CAR_MAKES
    | rules.EXTENDED_PHONE_BRANDS
    | rules.CAR_MAKES
    | rules.PHONE_BRANDS
    | {"mercedes benz": "Mercedes", "alfa romeo": "Alfa"}
)
# Known makes at least this long match any word within one edit. Shorter makes resemble too many words,
# so they are matched only when they also share a model.
MIN_FUZZY_MATCH_LENGTH = 5

UNRESOLVED = "(unresolved)"

# Minimum frequency, and co-occurrence rate with one make, for a word to extend a model name, as in "land cruiser".
MIN_SECOND_WORD_COUNT = 5
MIN_SECOND_WORD_COOCCURRENCE = 0.9

# A misspelling can have at most this share of its model's advert count, plus one. Dropped letters are
# common typos, whereas a name with a different letter is usually a different model.
MAX_DROPPED_LETTER_SHARE = 0.5
MAX_OTHER_TYPO_SHARE = 0.05

_MAKE_NAME_PATTERN = "|".join(sorted(MAKES, key=len, reverse=True)).replace(" ", "[ -]")
# Skip a make after "for", as in "swap for Nokia", because it is not the item for sale.
_KNOWN_MAKE_PATTERN = rf"(?<![^ -])(?<!\bfor )({_MAKE_NAME_PATTERN})(?:[ -](?:{_MAKE_NAME_PATTERN}))*(?![^ -])"
# Years, engine sizes and storage sizes describe one item, not a model.
_SPECIFICATION_PATTERN = (
    r"(?i)\b(?:(?:19[89]|20[012])[0-9]|[0-9]\.[0-9]|[0-9]{1,4} ?(?:gb|tb|cc))\b"
)

_TITLE_KEYS = ["category", "wording"]
_SPELLING_KEYS = ["make", "spelling"]


def _words(text: Column) -> Column:
    """Tokenize the text into lowercase words, keeping hyphenated names such as `x-trail` intact."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"[{WORD_CHARACTERS}]++(?:-[{WORD_CHARACTERS}]++)*+"), 0
    )


def _normalize_known_make() -> Column:
    """Look up the canonical name of the make in the `listed` column."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(MAKES)), F.lit(list(MAKES.values()))), "listed"
    )


def _explode_title_words(titles: DataFrame) -> DataFrame:
    """Explode titles into words, with `place` as the offset from the known make, or from the start if none."""
    parts = F.split("wording", _KNOWN_MAKE_PATTERN, 2)
    before = _words(F.when(F.size(parts) == 2, parts[0]).otherwise(""))
    after = _words(F.element_at(parts, -1))
    known_make = F.nullif(
        F.translate(F.regexp_extract("wording", _KNOWN_MAKE_PATTERN, 1), "-", " "),
        F.lit(""),
    )
    return (
        titles.withColumns({"listed": known_make, "lead": F.size(before)})
        .select("*", F.posexplode(F.concat(before, after)).alias("at", "word"))
        .selectExpr(
            "title_id", "category", "adverts", "listed", "word", "at - lead AS place"
        )
    )


def _build_vocabulary(title_words: DataFrame) -> DataFrame:
    """Find stop words (words usually outside a name position) and flag those that can extend a model name."""
    is_name_position = F.expr("place = 0 OR (place = 1 AND listed IS NULL)")
    is_make_specific = (F.sum("uses") >= MIN_SECOND_WORD_COUNT) & (
        F.max("uses") >= F.sum("uses") * MIN_SECOND_WORD_COOCCURRENCE
    )
    return (
        title_words.filter("category != 'property'")
        .groupBy("word", _normalize_known_make().alias("make"))
        .agg(
            F.sum("adverts").alias("uses"),
            sum_or_zero(F.when(is_name_position, F.col("adverts"))).alias("as_name"),
        )
        .groupBy("word")
        .agg(
            F.expr("2 * sum(as_name) < sum(uses) AS incidental"),
            is_make_specific.alias("loyal"),
        )
        .filter("incidental")
    )


def _normalize_unknown_make(word: Column) -> Column:
    candidate_makes = (name for name in MAKES if len(name) >= MIN_FUZZY_MATCH_LENGTH)
    fuzzy_matches = (
        F.when(F.levenshtein(word, F.lit(name), 1) >= 0, MAKES[name])
        for name in candidate_makes
    )
    return F.coalesce(*fuzzy_matches, title_case(word))


def _parse_titles(titles: DataFrame) -> DataFrame:
    """Extract the `make`, its raw text (`written`) and the model `spelling`, dropping titles without a make or model."""
    title_words = materialize(_explode_title_words(titles))
    tagged_words = salted_join(
        title_words, materialize(_build_vocabulary(title_words)), ["word"], "left"
    )
    entry = F.struct("place", "word")
    parsed_titles = (
        tagged_words.filter("place >= 0")
        .groupBy("title_id", "category", "adverts", "listed")
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnull("incidental"), entry))).alias(
                "names"
            ),
            F.map_from_entries(F.collect_list(F.when(F.col("loyal"), entry))).alias(
                "continuations"
            ),
        )
        .withColumn("first", F.expr("get(names, if(listed IS NULL, 1, 0))"))
        .filter("first IS NOT NULL")
    )
    spelling = F.expr(
        "concat_ws(' ', first.word, try_element_at(continuations, first.place + 1))"
    )
    return parsed_titles.select(
        "title_id",
        "category",
        "adverts",
        F.isnotnull("listed").alias("is_listed"),
        F.expr("coalesce(listed, names[0].word) AS written"),
        F.coalesce(
            _normalize_known_make(), _normalize_unknown_make(F.expr("names[0].word"))
        ).alias("make"),
        F.translate(spelling, "-", " ").alias("spelling"),
    )


def _explode_deletion_variants(df: DataFrame, name_column: str) -> DataFrame:
    """Replace `name_column` with its hash (`key`) and emit one row per hashed deletion variant (`form`).

    The variants are the full name and each single-character deletion. Names that share a variant are
    treated as one edit apart, which avoids pairwise comparison. Digits are never deleted: "s22" and
    "s23" are different models. A variant's hash is the XOR of its (character, position) hashes, so a
    cumulative XOR computes all variants in one pass over a name.
    """
    keyed = df.withColumn("key", F.xxhash64(name_column))
    letters = (
        keyed.select("key", name_column)
        .distinct()
        .select("key", F.posexplode(F.split(name_column, "")).alias("at", "letter"))
    )
    name_window = Window.partitionBy("key")
    running_window = name_window.orderBy("at")
    letter_hash = F.xxhash64("letter", "at")
    shifted_hash = F.xxhash64("letter", F.col("at") - 1)
    prefix_hash = F.bit_xor(letter_hash).over(running_window).bitwiseXOR(letter_hash)
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(name_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    variants = letters.withColumns(
        {
            "whole": F.bit_xor(letter_hash).over(name_window),
            "shorter": prefix_hash.bitwiseXOR(suffix_hash),
        }
    )
    variant_expr = (
        "explode(array(whole, if(letter BETWEEN '0' AND '9', whole, shorter))) AS form"
    )
    return materialize(
        keyed.drop(name_column).join(
            variants.selectExpr("key", variant_expr).distinct(), "key"
        )
    )


def _correct_makes(parsed_titles: DataFrame) -> DataFrame:
    """Replace an unknown make with a known or more frequent one that is one edit away and shares a model."""
    keys = F.xxhash64("make").alias("make_key"), F.xxhash64("spelling").alias(
        "model_key"
    )
    advert_counts = parsed_titles.groupBy("written", "is_listed", *keys).agg(
        F.sum("adverts").alias("adverts")
    )
    advert_counts = with_group_aggregates(
        advert_counts, ["written"], of_make=F.sum("adverts")
    )
    priority = F.struct("is_listed", "of_make", "make_key")
    corrections = (
        with_group_aggregates(
            _explode_deletion_variants(advert_counts, "written"),
            ["model_key", "form"],
            best=F.max(priority),
        )
        .filter("NOT is_listed AND (best.is_listed OR best.of_make > of_make)")
        .groupBy("key")
        .agg(F.max("best")["make_key"].alias("make_key"))
        .join(
            parsed_titles.select(keys[0], F.col("make").alias("corrected")).distinct(),
            "make_key",
        )
    )
    corrected = salted_join(
        parsed_titles.withColumn("key", F.xxhash64("written")),
        corrections,
        ["key"],
        "left",
    )
    return corrected.selectExpr(
        "title_id",
        "category",
        "adverts",
        "coalesce(corrected, make) AS make",
        "spelling",
    )


def _merge_spellings(parsed_titles: DataFrame) -> DataFrame:
    """Map each spelling to its canonical `model` and its most frequent category (`home`)."""
    spellings = materialize(
        parsed_titles.groupBy(*_SPELLING_KEYS, "category")
        .agg(F.sum("adverts").alias("adverts"))
        .groupBy(*_SPELLING_KEYS)
        .agg(
            F.expr("min(struct(-adverts, category)).category AS home"),
            F.sum("adverts").alias("adverts"),
        )
        .filter("home != 'property'")
        .withColumns(
            {"family": F.xxhash64("home", "make"), "key": F.xxhash64("spelling")}
        )
    )
    variants = _explode_deletion_variants(
        spellings.selectExpr("family", "spelling", "adverts", "len(spelling) AS size"),
        "spelling",
    )
    candidates = with_group_aggregates(
        variants,
        ["family", "form"],
        commonest=F.max(F.struct("adverts", "size", "key")),
    )
    is_deletion = F.col("size") < F.col("commonest.size")
    max_share = F.when(is_deletion, MAX_DROPPED_LETTER_SHARE).otherwise(
        MAX_OTHER_TYPO_SHARE
    )
    spelling_count = F.col("adverts")
    candidate_count = F.col("commonest.adverts")
    correction = F.when(
        (spelling_count < candidate_count)
        & (spelling_count <= candidate_count * max_share + 1),
        F.struct(is_deletion, "commonest"),
    )
    model_key = F.coalesce(F.max(correction)["commonest"]["key"], "key").alias(
        "model_key"
    )
    return (
        spellings.join(
            candidates.groupBy("family", "key").agg(model_key), ["family", "key"]
        )
        .join(
            spellings.selectExpr("family", "key AS model_key", "spelling AS model"),
            ["family", "model_key"],
        )
        .select(*_SPELLING_KEYS, "home", "model")
    )


def model_name_catalog(adverts: DataFrame) -> DataFrame:
    """Return one row per car or phone model, however rare, with its spellings, advert counts and price quartiles."""
    normalized_title = F.concat_ws(
        " ", _words(F.regexp_replace("title", _SPECIFICATION_PATTERN, " "))
    )
    eligible_adverts = adverts.filter(F.col("category").isin(*rules.CATEGORIES)).select(
        "category",
        normalized_title.alias("wording"),
        F.when(has_real_price(), F.col("price_kes")).alias("price_kes"),
    )
    # Salt the join key by price so that a very common title doesn't skew the join.
    title_id = F.md5(
        F.concat_ws(":", *_TITLE_KEYS, F.pmod(F.hash("price_kes"), F.lit(SALT_BUCKETS)))
    )
    title_price_counts = materialize(
        count_by_price(eligible_adverts, _TITLE_KEYS).withColumn("title_id", title_id)
    )
    parsed_titles = materialize(
        _parse_titles(
            title_price_counts.groupBy("title_id", *_TITLE_KEYS).agg(
                F.sum("listings").alias("adverts")
            )
        )
    )
    parsed_titles = materialize(_correct_makes(parsed_titles))
    models = salted_join(
        parsed_titles.drop("category"), _merge_spellings(parsed_titles), _SPELLING_KEYS
    )

    keys = ["category", "make", "model"]
    with_models = (
        title_price_counts.drop("wording")
        .join(models, "title_id", "left")
        .fillna(UNRESOLVED, ["make", "model"])
    )
    reclassified = with_models.filter("category != 'property'").withColumn(
        "category", F.coalesce("home", "category")
    )
    model_price_counts = count_by_price(reclassified, [*keys, "spelling"])
    return (
        rank_price_counts(materialize(model_price_counts), keys)
        .groupBy(*keys)
        .agg(
            F.array_join(F.sort_array(F.collect_set("spelling")), ", ").alias(
                "spellings"
            ),
            listing_count().alias("advert_count"),
            F.max("priced").alias("priced_count"),
            price_quantile(0.25).alias("q1_price_kes"),
            price_quantile(0.5).alias("median_price_kes"),
            price_quantile(0.75).alias("q3_price_kes"),
        )
    )
