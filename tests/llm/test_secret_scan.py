import random
import string

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from footfall.llm import secret_scan
from footfall.llm.random_forest import train_forest
from footfall.llm.secret_scan import (
    extract_candidate_findings,
    find_common_words,
    scan_secrets,
    train_secret_model,
)
from tests.llm.samples import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)


def generate_snippets(seed, count):
    """Yield (doc_id, text, path, is_secret) rows with one candidate each. All credentials are randomly generated."""
    rng = random.Random(seed)

    def generate_token(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(20, 40))) + "7"

    for doc_id in range(count):
        hex_token = generate_token("0123456789abcdef")
        alnum_token = generate_token(string.ascii_letters + string.digits)
        line, path, is_secret = rng.choice(
            [
                (f'token = "{hex_token}"', "src/app.py", True),
                (f'commit = "{hex_token}"', "src/app.py", False),
                (alnum_token, "deploy/prod.env", True),
                (alnum_token, "package-lock.json", False),
                (f"password={alnum_token}", "src/app.py", True),
                (f"password=your_password_here_{doc_id}", "src/app.py", False),
                (generate_token(string.digits), "src/app.py", False),
            ]
        )
        yield doc_id, f"{generate_text(doc_id, 6)} {line} {generate_text(-doc_id, 6)}", path, is_secret


def make_snippet_table(spark, seed, count):
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "is_secret": pa.bool_(),
    }
    return table(spark, generate_snippets(seed, count), **column_types)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_snippet_table(spark, 1, 700)
    return train_secret_model(
        extract_candidate_findings(docs).join(
            docs.select("doc_id", "is_secret"), "doc_id"
        )
    )


def test_classifies_held_out_findings_by_value_path_and_context(spark, model):
    scanned = scan_secrets(make_snippet_table(spark, 2, 500), model).collect()
    assert all(row.n_candidates == 1 for row in scanned)
    assert sum(bool(row.secrets) == row.is_secret for row in scanned) >= 490


def test_secrets_are_located_and_masked_without_python_udfs_or_shuffles(spark, model):
    # Fake credential used only for this test.
    value = "9f3a1c77b2e04d58a6c3e1f0b9d2478a"
    text = " ".join(
        f'é🙂 commit = "{value}" {generate_text(i, 5)} token = "{value}"'
        for i in range(9)
    )
    scanned = scan_secrets(
        make_documents(spark, [text]).withColumn("source", lit("src/app.py")), model
    )
    row = scanned.first()
    assert row.n_candidates == 18
    assert [
        text[secret.start - 9 : secret.start + secret.length] for secret in row.secrets
    ] == [f'token = "{value}'] * 9
    assert row.masked_text == text.replace(f'token = "{value}"', 'token = "[SECRET]"')
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_dictionary_coverage_and_common_word_extraction(spark):
    covered_chars = secret_scan._count_dictionary_chars(
        col("text"), ["pass", "password", "key", "word"]
    )
    docs = make_documents(spark, ["myPassword_KEY", "x9q2", "keypas"])
    assert collect_by_id(docs.withColumn("covered", covered_chars), "covered") == {
        0: 11,
        1: 0,
        2: 3,
    }
    docs = make_documents(spark, ["The cat the the", "the dog a1b", "dog the of", None])
    assert find_common_words(docs, 2) == ["the", "dog"]


def test_random_forest_learns_xor_feature_interaction(spark):
    points = spark.range(2000).selectExpr(
        "id AS draw", "array(int(id % 7), int(id % 5), int(id % 11)) AS features"
    )
    points = points.selectExpr(
        "*", "int((features[0] > 1) != (features[1] > 2)) AS label"
    )
    forest = train_forest(points.where("draw < 300"), trees=10, max_depth=6)
    assert (
        points.where(
            (forest.probability(col("features")) >= 0.5).cast("int") != col("label")
        ).count()
        < 40
    )


def test_edge_cases(spark, model):
    docs = make_edge_case_documents(spark)
    scanned = scan_secrets(docs, model)
    assert scanned.count() == 8 and collect_by_id(
        scanned, "masked_text"
    ) == collect_by_id(docs, "text")
    assert all(
        result == (0, [])
        for result in collect_by_id(scanned, "n_candidates", "secrets").values()
    )
    assert_extra_columns_preserved(scanned, replaced=["secrets"])
    assert scan_secrets(docs.limit(0), model).count() == 0

    empty_model = train_secret_model(
        extract_candidate_findings(docs).withColumn("is_secret", lit(None)), max_depth=1
    )
    # An extremely long fake credential.
    long_secret_docs = (
        docs.where("doc_id = 0")
        .drop("source")
        .withColumn("text", lit("key=" + "aB3" * 20_000))
    )
    assert collect_by_id(
        scan_secrets(long_secret_docs, empty_model), "masked_text"
    ) == {0: "key=[SECRET]"}
