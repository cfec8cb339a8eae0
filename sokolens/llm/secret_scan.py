"""Detect credentials in text using only DataFrame operations.

A high-recall regex extracts candidates: every long token, the full value assigned to a name containing a credential
keyword, and other assigned values of at least eight characters. URLs are searched for credentials rather than
treated as candidates. A random forest trained on manually labelled findings then filters out false positives:
hashes, ids, names and placeholders.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens.llm.expressions import evaluate_once, sample_training_rows
from sokolens.llm.forest import Forest

CONTEXT_CHARS = 64
NEIGHBOUR_WORDS = 4
FINDING_COLUMNS = ("candidate", "before", "after", "path")

# Context keywords that indicate a credential, a non-secret identifier, or an example value.
CREDENTIAL_WORDS = """access api apikey auth authorization bearer credential credentials key pass passphrase passwd
    password private pwd secret token""".split()
IDENTIFIER_WORDS = """build card checksum class commit digest etag fingerprint guid hash href id integrity isbn md name
    number order public request revision sha src trace url uuid version""".split()
EXAMPLE_WORDS = "demo dummy example fake mock placeholder sample test".split()

_SEPARATOR_PATTERN = r"""["']?+\]?+\h*+(?>:=|=>|=(?!=)|:(?!:))\h*+"""
_OPENING_QUOTE_PATTERN = r"""(?:"{3}|'{3}|["'])?+"""
_NOT_URL_PATTERN = r"(?!\w++://)"

# The separator after a name containing a credential keyword, such as `DB_PASSWORD` or `secretKeyBase`.
_CREDENTIAL_NAME_PATTERN = (
    rf"(?i:{'|'.join(CREDENTIAL_WORDS)})s?(?![a-z])[\w.-]{{0,{CONTEXT_CHARS}}}"
)
_CREDENTIAL_ASSIGNMENT_PATTERN = rf"(?<=\w)(?={_SEPARATOR_PATTERN})(?<={_CREDENTIAL_NAME_PATTERN}){_SEPARATOR_PATTERN}"

# An unquoted credential ends at whitespace, trailing punctuation, a closing tag or the next credential assignment.
_UNQUOTED_END_PATTERN = (
    r"""[,;](?!\S)|["'](?![^\s,;)\]}>])|</"""
    rf"""|[,;&][\w.-]++{_CREDENTIAL_ASSIGNMENT_PATTERN}|{_CREDENTIAL_ASSIGNMENT_PATTERN}(?:(?<=\h)|["'])"""
)
_FULL_VALUE_PATTERNS = (
    *(
        rf"(?<={quote})(?:\\.|{quote}{quote}(?!{quote})|[^{quote}\r\n])++"
        for quote in "\"'"
    ),
    rf"""(?<!["'])(?![{{\[]++["'])(?:(?!{_UNQUOTED_END_PATTERN})\S)++""",
)
_CREDENTIAL_PATTERN = rf"{_CREDENTIAL_ASSIGNMENT_PATTERN}{_OPENING_QUOTE_PATTERN}{_NOT_URL_PATTERN}(?:{'|'.join(_FULL_VALUE_PATTERNS)})"

# In a URL's query string or userinfo, a credential ends at the next URL delimiter.
_URL_CREDENTIAL_PATTERN = (
    rf"""(?={_CREDENTIAL_ASSIGNMENT_PATTERN})(?:(?<=[?&][\w.-]{{1,{CONTEXT_CHARS}}})=[^\s"'<>&]++"""
    rf"""|(?<=://[\w.-]{{1,{CONTEXT_CHARS}}}):[^\s"'<>/]+(?=@))"""
)

# For other names, match quoted or unquoted values of at least eight characters, without consuming a credential.
_QUOTED_VALUE_PATTERN = rf"""(?<=[=:>])\h*+["']{_NOT_URL_PATTERN}(?:(?!{_CREDENTIAL_ASSIGNMENT_PATTERN})[^\s"']){{8,}}+(?=["'=:\]])"""
_UNQUOTED_VALUE_PATTERN = rf"""(?<=[=:])\h*+(?!/){_NOT_URL_PATTERN}(?:(?!{_CREDENTIAL_ASSIGNMENT_PATTERN})[^\s"'<>,;&@]){{8,}}+"""

# Match long tokens anywhere in the text, excluding plain words.
_TOKEN_CHAR_PATTERN = r"[\w+/-]"
_LONG_TOKEN_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?![A-Z]?[a-z]++(?!{_TOKEN_CHAR_PATTERN})){_TOKEN_CHAR_PATTERN}{{16,}}+(?:\.{_TOKEN_CHAR_PATTERN}{{16,}}+){{0,2}}"
    rf"""(?:(?!{_CREDENTIAL_ASSIGNMENT_PATTERN})==?+(?![\w"']))?"""
)

# A lookbehind can't span unbounded whitespace, so each match includes the candidate's prefix (`_VALUE_PREFIX_PATTERN`).
CANDIDATE_PATTERN = rf"(?={_SEPARATOR_PATTERN})(?:{_URL_CREDENTIAL_PATTERN}|{_CREDENTIAL_PATTERN})|(?<!\w)(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"
_VALUE_PREFIX_PATTERN = rf"^(?:{_SEPARATOR_PATTERN})?+\h*+{_OPENING_QUOTE_PATTERN}"

# Path types: tests, examples and docs; configuration; generated files.
PATH_TYPE_PATTERNS = (
    r"(?<![a-z])(?:(?:conftest|test(?:data|ing)?|spec|example|sample|fixture|mock|readme)s?(?![a-z])|docs?/)",
    r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|toml|properties|tf)$",
    r"[.-]lock(?![a-z])|\.sum$|\.min\.|\.map$|\.svg$|\.log$|(?<![^/])vendor/|node_modules",
)

# Key prefixes of well-known services. These keys can be live even in tests or examples.
VENDOR_PREFIX_PATTERN = (
    r"^(?:A[KS]IA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|xox[abprs]-)"
)

# Words commonly used in identifiers and placeholders.
DICTIONARY = (
    *CREDENTIAL_WORDS,
    *EXAMPLE_WORDS,
    *"""account admin application buffer cache change client config connection content context controller count create
    data default delete description document enter environment error event factory file format handler header here
    image index information input insert internal item length list local manager message method model module name
    network number object option output page path production project property provider read redacted replace request
    resource response result server service session setting source storage stream string system table time type
    update user value version window write your""".split(),
)

_CHAR_RUN_PATTERN = "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"
_SEQUENTIAL_CHARS_PATTERN = "|".join(
    f"{char}(?={next_char})"
    for chars in (string.ascii_lowercase, string.digits)
    for char, next_char in pairwise(chars)
)


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return candidate secrets with `doc_id`, `start` (a zero-based code point offset) and `FINDING_COLUMNS`.

    `before` and `after` hold the candidate's context on the same line. Label these rows to train a scanner.
    """
    text = F.col("text").cast("string")
    path = F.col(path_column) if path_column else F.lit(None)
    matches_df = docs.select(
        F.struct(
            "doc_id",
            path.cast("string").alias("path"),
            F.xxhash64(text).alias("text_hash"),
        ).alias("document"),
        text.alias("text"),
        evaluate_once(F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)).alias(
            "found"
        ),
    )
    matches_df = matches_df.filter("size(found) > 0").withColumn(
        "gaps", evaluate_once(F.split("text", CANDIDATE_PATTERN))
    )
    matches, gaps = F.col("found"), F.col("gaps")

    def extract_prefix(index: Column) -> Column:
        return F.regexp_extract(F.get(matches, index), _VALUE_PREFIX_PATTERN, 0)

    def build_finding(match: Column, index: Column) -> Column:
        before = F.concat_ws(
            "",
            F.get(gaps, index - 1),
            F.get(matches, index - 1),
            gaps[index],
            extract_prefix(index),
        )
        after = F.concat_ws("", gaps[index + 1], extract_prefix(index + 1))
        return F.struct(
            index.alias("number"),
            F.regexp_replace(match, _VALUE_PREFIX_PATTERN, "").alias("candidate"),
            F.substring_index(F.right(before, F.lit(CONTEXT_CHARS)), "\n", -1).alias(
                "before"
            ),
            F.substring_index(F.left(after, F.lit(CONTEXT_CHARS)), "\n", 1).alias(
                "after"
            ),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
        )

    end = F.sum("advance").over(Window.partitionBy("document").orderBy("number"))
    return (
        matches_df.select("document", F.inline(F.transform(matches, build_finding)))
        .repartition("document")
        .distinct()
        .select(
            "document.doc_id",
            "document.path",
            (end - F.length("candidate")).alias("start"),
            *FINDING_COLUMNS[:3],
        )
    )


def _tokenize_context(context_column: str) -> Column:
    """Tokenize a context column into lowercase words, splitting identifiers like `apiKey` and `API_KEY`."""
    words = F.regexp_extract_all(
        context_column, F.lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0
    )
    return F.transform(words, lambda word: F.lower(word))


def _keyword_proximity(words: Column, keywords: Sequence[str]) -> Column:
    """Return the reciprocal rank of the first keyword within `NEIGHBOUR_WORDS` words, or 0 if there is none."""
    is_keyword = F.transform(
        F.slice(words, 1, NEIGHBOUR_WORDS),
        lambda word: word.rlike(f"^({'|'.join(keywords)})$"),
    )
    return F.zeroifnull(F.try_divide(F.lit(1), F.array_position(is_keyword, True)))


def _build_features(dictionary: Sequence[str]) -> Column:
    """Build features for length, character transitions and classes, dictionary coverage, path, context and prefix."""
    candidate = F.col("candidate")
    length = F.greatest(F.length("candidate"), F.lit(1))
    lowered = F.lower(candidate)
    word_pattern = "|".join(
        map(
            re.escape,
            sorted({word.lower() for word in dictionary}, key=lambda w: (-len(w), w)),
        )
    )
    before = F.reverse(_tokenize_context("before"))
    after = _tokenize_context("after")

    def match_rate(pattern: str, column: Column = candidate) -> Column:
        return F.regexp_count(column, F.lit(pattern)) / length

    features = [
        length,
        *(
            match_rate(pattern)
            for pattern in (
                _CHAR_RUN_PATTERN,
                "[a-z][A-Z]",
                "[A-Za-z][0-9]",
                r"(.)(?=\1)",
            )
        ),
        *(
            match_rate(pattern, lowered)
            for pattern in (
                "[aeiouy][^aeiouy0-9]",
                _SEQUENTIAL_CHARS_PATTERN,
                "[0-9a-f]",
            )
        ),
        *(
            match_rate(pattern)
            for pattern in ("[0-9]", "[A-Z]", "[-_./]", r"[^\x21-\x7E]")
        ),
        1 - F.length(F.regexp_replace(lowered, word_pattern, "")) / length,
        *(F.lower("path").rlike(pattern) for pattern in PATH_TYPE_PATTERNS),
        *(
            _keyword_proximity(before, keywords)
            for keywords in (CREDENTIAL_WORDS, IDENTIFIER_WORDS, EXAMPLE_WORDS)
        ),
        _keyword_proximity(after, EXAMPLE_WORDS),
        F.col("before").rlike(r"""[=:]\s*["']?$"""),
        F.col("after").rlike(r"""^["']?\s*[=:(]"""),
        candidate.rlike(VENDOR_PREFIX_PATTERN),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    filled_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in FINDING_COLUMNS
    )
    return findings.select(F.struct("*").alias("row"), *filled_columns).select(
        "row", _build_features(dictionary).alias("features")
    )


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_rows: int = 100_000,
        dictionary: Sequence[str] = DICTIONARY,
        trees: int = 40,
        depth: int = 10,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on a hash-based sample of at most `max_rows` findings with `FINDING_COLUMNS` and `is_secret`.

        Unlabelled rows are dropped and other nulls are treated as empty strings. Both classes must be present.
        """
        labelled = findings.select(*FINDING_COLUMNS, "is_secret").filter(
            "is_secret IS NOT NULL"
        )
        sample = sample_training_rows(labelled, max_rows)
        if sample.select("is_secret").distinct().count() < 2:
            raise ValueError("Training needs both secrets and false positives.")
        examples = _with_features(sample, dictionary).selectExpr(
            "features", "row.is_secret AS label"
        )
        return cls(Forest.fit(examples, trees, depth, seed), dictionary)

    def judge(self, findings: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Classify findings, returning each as a `row` struct with its `score` (fraction of votes) and `is_secret`."""
        scored = self.forest.score(_with_features(findings, self.dictionary))
        return scored.withColumn("is_secret", F.col("score") >= min_score)

    def scan(
        self, docs: DataFrame, path_column: str | None = None, min_score: float = 0.5
    ) -> DataFrame:
        """Scan full documents and return the `find_candidates` rows with `score` and `is_secret` added.

        `min_score` is inclusive. Null or empty text yields no candidates, a null path matches no path
        type, and a null `doc_id` is preserved. Duplicate rows are reported once, and empty input
        returns no rows. Only candidates are shuffled.
        """
        return self.judge(find_candidates(docs, path_column), min_score).select(
            "row.*", "score", "is_secret"
        )
