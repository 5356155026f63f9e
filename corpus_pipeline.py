"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the dataset directory. All but
the last return documents with the input schema. Every stage accepts empty input, null or duplicate
ids, and long or null texts; see the corresponding operator in ``solemart.llm`` for how those rows
are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.llm import production
from solemart.llm.batches import stored
from solemart.llm.decontamination import drop_contaminated, find_contamination
from solemart.llm.jaccard_join import JaccardJoin, deduplicate_by_component
from solemart.llm.production import read_corpus_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. A null text is scored as empty.

    The classifier is trained on the dataset's labelled documents, so a document's score does not
    depend on the other input rows. If there are no labels, all documents are kept.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = production.train_quality_classifier(training_docs, labels)
    if not model.is_trained:
        return docs
    scored = model.score(_wrap_documents(docs, "text"))
    return scored.filter(F.col("score") >= production.MIN_QUALITY).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents with no words or a null id are not clustered and are always kept.
    """
    return deduplicate_by_component(docs, JaccardJoin(docs).components())


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and update ``n_chars``. Other documents are unchanged."""
    scanned = production.scan_secrets(_wrap_documents(docs, "text", "source"))
    redacted = (
        F.col("document")
        .withField("text", F.col("redacted_text"))
        .withField(
            "n_chars", F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        )
    )
    document = F.when(F.size("findings") > 0, redacted).otherwise(F.col("document"))
    return scanned.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null text becomes one end token."""
    return production.pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in ``document`` so outputs cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("document"))
