"""Tests for the secret scanner, evaluated on held-out findings. All credentials are random, synthetic test data."""

import string
import uuid
from random import Random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sokolens.llm.expressions import create_local_table
from sokolens.llm.forest import Forest
from sokolens.llm.secret_scan import SecretScanner, find_candidates
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
)

LABELLED_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
SAMPLE_SECRET = "q7Lm2Zx9Tb4Vn8Kd1Wc6Hs3Fp5Rj0Gy"


def make_labelled_findings(count: int, seed: int) -> list[tuple]:
    """Generate secrets and false positives that differ in one feature: context, path, words or character transitions."""
    rng = Random(seed)
    rows = []
    for _ in range(count):
        alphabet = rng.choice(
            [string.ascii_letters + string.digits, "0123456789abcdef"]
        )
        value = "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        assignment_prefix = f'{rng.choice(["apiKey", "AUTH_TOKEN", "password"])} = "'
        placeholder = "_".join(
            rng.sample(["your", "secret", "value", "here", "insert", "default"], 4)
        )
        variants = [
            *[
                (
                    value,
                    assignment_prefix,
                    '"',
                    rng.choice(["app/main.py", ".env", None]),
                    True,
                )
            ]
            * 3,
            (
                value,
                f'{rng.choice(["commit", "sha256"])} = "',
                '"',
                rng.choice(["app/main.py", None]),
                False,
            ),
            (value, assignment_prefix, '"', "tests/fixtures.py", False),
            (placeholder, assignment_prefix, '"', rng.choice([".env", None]), False),
            (rng.choice("x0*") * len(value), assignment_prefix, '"', None, False),
            (str(uuid.UUID(int=rng.getrandbits(128))), "see ", " above", None, False),
        ]
        rows.append(rng.choice(variants))
    return rows


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    invalid_rows = [(None, None, None, None, False), (SAMPLE_SECRET, "", "", "", None)]
    return SecretScanner.fit(
        create_local_table(
            spark, make_labelled_findings(1500, 1) + invalid_rows, LABELLED_SCHEMA
        ),
        max_rows=1200,
    )


def test_classifies_held_out_secrets_and_false_positives(spark, scanner):
    predictions = scanner.judge(
        create_local_table(spark, make_labelled_findings(500, 2), LABELLED_SCHEMA)
    ).collect()
    for label in (True, False):
        is_correct = [
            row.is_secret == label for row in predictions if row.row.is_secret == label
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct) > 100


def test_forest_expression_matches_fitted_tree_votes(spark):
    training_df = spark.range(0, 300, 1, 1).select(
        F.array(F.rand(1), F.rand(2) * 1e-5, -F.rand(3)).alias("features")
    )
    training_df = training_df.withColumn(
        "label", F.expr("features[0] + 1e5 * features[1] + features[2] * rand(4) > 0.7")
    )
    training_df = spark.createDataFrame(training_df.toArrow()).coalesce(1)
    scores = (
        Forest.fit(training_df, trees=4, depth=4, seed=9)
        .score(training_df)
        .select("score")
        .collect()
    )

    vectors_df = training_df.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    trees = RandomForestClassifier(numTrees=4, maxDepth=4, seed=9).fit(vectors_df).trees
    votes = zip(
        *(tree.transform(vectors_df).select("prediction").collect() for tree in trees)
    )
    assert [score for (score,) in scores] == [
        sum(vote for (vote,) in row_votes) / 4 for row_votes in votes
    ]


def test_finds_long_tokens_and_assigned_values_with_offsets(spark):
    text = (
        f"\N{FIRE} Donaudampfschifffahrt {SAMPLE_SECRET}\npwd='s3cr3t!pw' at https://example.org/a?token=abc123def&x=1\n"
        "postgres://admin:hunter2hunter@db.example and dGhpcyBpcyBtYWRlIHVw0A== too, but not: short"
    )
    rows = (
        find_candidates(make_documents_df(spark, [(1, text)]))
        .orderBy("start")
        .collect()
    )
    expected = [
        SAMPLE_SECRET,
        "s3cr3t!pw",
        "abc123def",
        "hunter2hunter",
        "dGhpcyBpcyBtYWRlIHVw0A==",
    ]
    assert [row.candidate for row in rows] == expected
    assert all(text[row.start :].startswith(row.candidate) for row in rows)
    assert (rows[0].after, rows[1].before) == ("", "pwd='")


def test_assigned_credentials_are_extracted_in_full(spark):
    # All of these credentials are synthetic test data.
    cases = {
        "DB_PASSWORD=P@ssw0rd!2024": ["P@ssw0rd!2024"],
        "password:" + " \t" * 200 + "Tr4mw!re92Kq": ["Tr4mw!re92Kq"],
        'passphrase   =   "plum otter, \\"gravel\\" tide" # note': [
            'plum otter, \\"gravel\\" tide'
        ],
        "pwd=x7!\r\nsecret: 'it''s 9'": ["x7!", "it''s 9"],
        "PASSWORD_PROD=a,b;c&d<e'f;": ["a,b;c&d<e'f"],
        "DATABASE_ADMIN_PASSWORD=@b3": ["DATABASE_ADMIN_PASSWORD", "@b3"],
        "env: PGPASSWORD=P@ss": ["PGPASSWORD", "P@ss"],
        "pwd=a@1;token=b@2": ["a@1", "b@2"],
        '{"auth":{"apiKey":"a b"}}': ["a b"],
        "conf['secret'] => 'c d'": ["c d"],
        "api_url = https://token:a@1@x.test/?key=b2&x=1": ["a@1", "b2"],
        'colour:     aquamarine, size =\t\t"enormous"': ["aquamarine", "enormous"],
        'password = ""\ntoken:\nauthor: Kim': [],
        'secret = "'
        + "a b" * 50_000
        + '"\npwd='
        + "a@" * 50_000: ["a b" * 50_000, "a@" * 50_000],
    }
    texts = list(cases)
    rows = (
        find_candidates(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("start")
        .collect()
    )
    assert {
        text: [row.candidate for row in rows if texts[row.doc_id] == text]
        for text in texts
    } == cases
    for row in rows:
        assert texts[row.doc_id][row.start - len(row.before) :].startswith(
            row.before + row.candidate + row.after
        )


def test_scan_covers_full_texts_and_edge_cases_without_python_udfs(spark, scanner):
    leak = f'api_key = "{SAMPLE_SECRET}"'
    rows = [
        (1, f"{LONG_TEXT}\n{leak}"),
        (None, leak),
        (2, leak),
        (2, leak),
        (3, leak, "tests/a.py"),
    ]
    rows += [(4, "9" * 300_000), (5, f'commit = "{SAMPLE_SECRET}"')]
    findings_df = scanner.scan(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + rows), path_column="source"
    )
    assert "Python" not in get_executed_plan(findings_df)
    expected_secrets = [(1, len(LONG_TEXT) + 12, True), (None, 11, True), (2, 11, True)]
    expected_non_secrets = [(3, 11, False), (4, 0, False), (5, 10, False)]
    assert_same_rows(
        findings_df.select("doc_id", "start", "is_secret"),
        expected_secrets + expected_non_secrets,
    )
    assert scanner.scan(make_documents_df(spark, [])).collect() == []


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(
            create_local_table(
                spark, [(SAMPLE_SECRET, "", "", "", True)], LABELLED_SCHEMA
            )
        )
