"""Tests for the secret scanner. All credentials are synthetic and come from a seeded generator."""

import random
import string

import pytest
from pyspark.sql import functions as F

from solemart.llm.secret_examples import CODE_WORDS, generate_synthetic_findings
from solemart.llm.secret_scan import (
    REDACTION,
    build_corpus_dictionary,
    fit_secret_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)
from tests.support import make_df

RNG = random.Random(24)
HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def made_up(alphabet, length):
    return "".join(RNG.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    dictionary = build_corpus_dictionary(
        documents(spark, [TextGenerator(25).text(3000), None]), 500
    )
    return fit_secret_model(
        generate_synthetic_findings(spark, dictionary), [*dictionary, *CODE_WORDS]
    )


def test_detects_credentials_without_false_positives(spark, model):
    key_lines = "\n".join(made_up(ALPHANUMERIC, 64) for _ in range(3))
    key_file = (
        f"-----BEGIN RSA PRIVATE KEY-----\n{key_lines}\n-----END RSA PRIVATE KEY-----"
    )
    secrets = [
        ("{}", "AKIA" + made_up(string.ascii_uppercase, 16), "aws_access_key"),
        ("({})", "ghp_" + made_up(ALPHANUMERIC, 36), "github_token"),
        ("{}", key_file, "private_key"),
        (
            "Bearer {}",
            ".".join(f"eyJ{made_up(ALPHANUMERIC, 30)}" for _ in range(3)),
            "web_token",
        ),
        ('token = "{}"', made_up(HEX, 40), "generic"),
        ("password={}.", made_up(HEX, 18), "generic"),
        ("DB_PASSWORD: '{}'", made_up(ALPHANUMERIC, 14), "generic"),
        ("postgres://app:{}@db.example", made_up(ALPHANUMERIC, 12), "generic"),
    ]
    non_secrets = [
        f"commit {made_up(HEX, 40)}",
        f"sha256: {made_up(HEX, 64)}",
        "-".join(made_up(HEX, size) for size in (8, 4, 4, 4, 12)),
        "createConnectionFactory2(",
        "password=YOUR_PASSWORD_HERE",
        'api_key = "xxxxxxxxxxxxxxxxxxxx"',
        "token: <your-access-token>",
        "KALOMIRENTUSHAORBELIN",
    ]
    generator = TextGenerator(25)
    passages = [template.format(value) for template, value, _ in secrets] + non_secrets
    texts = [
        f"É {generator.text(30)} {passage} {generator.text(30)}" for passage in passages
    ]
    rows = collect_sorted_by_id(model.scan(documents(spark, texts)))

    assert [row["n_candidates"] for row in rows] == [1] * len(rows)
    for row, (_, value, kind) in zip(rows, secrets, strict=False):
        actual = [
            (row["text"][finding["start"] :][: finding["length"]], finding["kind"])
            for finding in row["findings"]
        ]
        assert actual == [(value, kind)]
        assert row["redacted_text"] == row["text"].replace(value, REDACTION)
    assert [row["redacted_text"] for row in rows[len(secrets) :]] == texts[
        len(secrets) :
    ]


def test_scans_many_candidates_and_edge_cases_without_python_udfs(spark, model, capsys):
    keys = [
        "AKIA" + made_up(string.ascii_uppercase + string.digits, 16) for _ in range(150)
    ]
    text_with_keys = " and ".join(f"{key} commit {made_up(HEX, 40)}" for key in keys)
    texts = [text_with_keys, f"password={REDACTION}", *EDGE_CASE_TEXTS]
    conflicting_values = ["clash"] * len(texts)
    docs = documents(
        spark,
        texts,
        [0, *[1] * 6, *[None] * 6],
        c=conflicting_values,
        findings=conflicting_values,
        i=conflicting_values,
    )
    scanned_df = model.scan(docs)
    first_row, *other_rows = collect_sorted_by_id(scanned_df)
    assert [
        text_with_keys[finding["start"] :][: finding["length"]]
        for finding in first_row["findings"]
    ] == keys
    assert len(other_rows) == 12
    assert all(
        (row["findings"], row["redacted_text"]) == ([], row["text"])
        for row in other_rows
    )
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_model_learns_paths_to_ignore_from_labelled_findings(spark):
    labelled_rows = [
        (made_up(HEX, 32), "token=", None, path, path == "deploy/run.sh")
        for path in ["deploy/run.sh", "tests/data.py"] * 40
    ]
    findings = make_df(
        spark,
        FINDING_SCHEMA,
        [*labelled_rows, (None, "", "", "", True), ("x", "", "", "", None)],
    )
    docs = documents(
        spark, [f"token={made_up(HEX, 32)}"] * 3, path=["a.sh", "tests/b.py", None]
    )
    rows = collect_sorted_by_id(
        fit_secret_model(findings, [], trees=9).scan(docs, F.col("path"))
    )
    assert [len(row["findings"]) for row in rows] == [1, 0, 1]


def test_redacts_all_candidates_without_training_data(spark):
    untrained_model = fit_secret_model(make_df(spark, FINDING_SCHEMA, []), [])
    assert (
        untrained_model.scan(documents(spark, ["key=changeme"])).first().redacted_text
        == "key=[SECRET]"
    )
