"""Settings and helpers shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solemart.llm.packing import assign_pieces_to_sequences, tokenize_into_pieces
from solemart.llm.quality_classifier import QualityModel, fit_quality_model
from solemart.llm.secret_examples import CODE_WORDS, generate_synthetic_findings
from solemart.llm.secret_scan import build_corpus_dictionary, fit_secret_model
from solemart.llm.tokenization import tokenizer_file
from solemart.sources.dataset import table_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
MIN_QUALITY = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Check whether a document is in the 25% held out from quality classifier training."""
    return in_fold(2, of=4)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, excluding the holdout set."""
    train_labels = labels.filter(~is_quality_holdout()).selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_quality_model(docs, train_labels)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan for secrets using the corpus dictionary and synthetic findings, with ``source`` as the path."""
    dictionary = build_corpus_dictionary(docs)
    findings = generate_synthetic_findings(docs.sparkSession, dictionary)
    return fit_secret_model(findings, [*dictionary, *CODE_WORDS]).scan(
        docs, F.col("source")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents and assign the pieces to sequences, replacing token ids with their CRC-32."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
