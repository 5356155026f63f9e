"""Tests for the built-in corpus queries and for the pipeline on a corpus with injected defects."""

import inspect
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from solemart.llm import definitions, queries
from solemart.llm.batches import stored
from solemart.sources.dataset import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)
from tests.support import make_arrow_table, assert_same_rows, run_sql

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]
CONFLICTING_COLUMN_NAMES = (
    "score",
    "document",
    "row",
    "findings",
    "component_id",
    "text_hash",
    "length",
    "a.b",
)


def write_corpus(corpus_dir, **rows_by_table):
    for name, ddl in TABLES.items():
        table = make_arrow_table(StructType.fromDDL(ddl), rows_by_table.get(name, []))
        for column in CONFLICTING_COLUMN_NAMES if name == "documents" else ():
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, table_path(corpus_dir, name))
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rule_verdicts, definitions.WORD_COUNTS_SQL),
        (queries.near_duplicate_components, definitions.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["word counts", "components", "contamination"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, pq.read_table(table_path(data_dir, name)))
        expected = run_sql(conn, sql)
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "prediction", "table", "truth", "fold"),
    [
        (queries.quality_scores, "predicted", "labels", "quality", (2, 4)),
        (queries.document_languages, "lang_pred", "documents", "lang", (1, 3)),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, prediction, table, truth, fold):
    labels_by_id = dict(
        spark.read.parquet(table_path(data_dir, table))
        .select("doc_id", truth)
        .collect()
    )
    rows = collect_sorted_by_id(query(spark, data_dir))
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % fold[1] == fold[0]
        )
    eval_rows = [
        row
        for row in rows
        if row["held_out"] and labels_by_id.get(row["doc_id"]) is not None
    ]
    assert (
        sum(row[prediction] == labels_by_id[row["doc_id"]] for row in eval_rows)
        >= 0.95 * len(eval_rows)
        > 0
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_quality_stage_classifies_unlabelled_documents(spark, tmp_path):
    generator = TextGenerator(27)
    texts = [generator.text(150) for _ in range(61)]
    texts += ["!! ".join(generator.words(80)).upper() for _ in range(21)]
    good_text, *training_texts, bad_text = texts
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in enumerate(training_texts)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)]
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    new_docs = documents(spark, [good_text, bad_text], ids=[500, 501])
    assert (
        collect_sorted_by_id(
            corpus_pipeline.drop_low_quality(spark, new_docs, corpus_dir)
        )
        == collect_sorted_by_id(new_docs)[:1]
    )


def test_quality_stage_keeps_all_documents_without_training_labels(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs, write_corpus(tmp_path))
    assert collect_sorted_by_id(filtered_df) == collect_sorted_by_id(docs)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    generator = TextGenerator(26)
    benchmark_item = generator.text(40)
    # Synthetic credential, not a real AWS key.
    credential = "AKIA" + "".join(generator.random.choices("ABCDEFGHJK234567", k=16))
    texts = {doc_id: generator.text(150) for doc_id in range(60)}
    texts |= {
        doc_id: "!! ".join(generator.words(80)).upper() for doc_id in range(60, 80)
    }
    texts |= {
        80: texts[1],
        81: generator.edited(texts[2], 2),
        82: f"{generator.text(100)} {benchmark_item}",
        83: f"{generator.text(70)} {credential} {generator.text(70)}",
    }
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in texts.items()]
    rows.append(rows[3])
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )
    docs = spark.read.parquet(table_path(corpus_dir, "documents"))
    edge_cases = [
        (None if n % 2 else 100 + n, text, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases = spark.createDataFrame(
        [row + ("extra",) * len(CONFLICTING_COLUMN_NAMES) for row in edge_cases],
        docs.schema,
    )

    dropped_ids_by_stage, remaining_ids = [], set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs.union(edge_cases), corpus_dir), name)
        assert result.dtypes == docs.dtypes
        output_rows = collect_sorted_by_id(result)
        assert all(
            row[column] == "extra"
            for row in output_rows
            for column in CONFLICTING_COLUMN_NAMES
        )
        output_corpus_ids = [
            row["doc_id"] for row in output_rows if row["doc_id"] in texts
        ]
        assert name == "quality_classifier" or len(output_rows) == len(
            set(output_corpus_ids)
        ) + len(EDGE_CASE_TEXTS)
        dropped_ids_by_stage.append(remaining_ids - set(output_corpus_ids))
        remaining_ids, docs = set(output_corpus_ids), result.filter("doc_id < 100")
    assert dropped_ids_by_stage == [set(range(60, 80)), {80, 81}, {82}, set()]

    texts[83] = texts[83].replace(credential, "[SECRET]")
    assert [(row["text"], row["n_chars"]) for row in collect_sorted_by_id(docs)] == [
        (texts[doc_id], len(texts[doc_id])) for doc_id in sorted(remaining_ids)
    ]
    first_pieces = corpus_pipeline.pack_sequences(
        spark, docs.union(edge_cases), corpus_dir
    ).filter("piece = 0")
    assert first_pieces.count() == len(remaining_ids) + len(EDGE_CASE_TEXTS)
