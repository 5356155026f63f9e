"""Queries that run the corpus operators with production settings on a dataset directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.llm import production
from solemart.llm.decontamination import find_contamination
from solemart.llm.html_extraction import fit_content_model, label_by_markup
from solemart.llm.jaccard_join import JaccardJoin
from solemart.llm.language_id import fit_language_profiles
from solemart.llm.production import in_fold, read_corpus_table
from solemart.llm.quality_rules import apply_quality_rules, fit_compression_bands
from solemart.llm.suffix_dedup import remove_duplicate_substrings
from solemart.llm.tokenization import count_tokens, tokenizer_file

COUNTING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed sequence of up to 1,024 tokens."""
    return production.pack_documents(_read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics and its filter result."""
    docs = _read_documents(spark, data_dir)
    return apply_quality_rules(docs, fit_compression_bands(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reject_reason",
        "ratio",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and kinds of secrets in each document, and a hash of its redacted text."""
    return production.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_candidates").cast("long"),
        F.size("findings").cast("long").alias("n_secrets"),
        _array_sum(F.col("findings.length")).alias("n_secret_chars"),
        F.array_join(F.array_sort(F.array_distinct("findings.kind")), ",").alias(
            "kinds"
        ),
        F.sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(_read_documents(spark, data_dir)).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the result per document."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the 25% holdout."""
    docs = _read_documents(spark, data_dir)
    model = production.train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return model.score(docs).select(
        "doc_id",
        production.is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= production.MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is over the limit of 2,048."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), tokenizer_file(COUNTING_VOCABULARY)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = fit_content_model(label_by_markup(pages)).extract(pages)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fitted without the one-third holdout."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", in_fold(1, of=3))
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_sum(array_col: Column) -> Column:
    return F.aggregate(array_col, F.lit(0).cast("long"), lambda acc, x: acc + x)
