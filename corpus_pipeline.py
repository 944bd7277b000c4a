"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory containing the
auxiliary tables. Every stage except the last returns only the columns of the documents table. All
stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ledgermill.llm.decontamination import drop_contaminated
from ledgermill.llm.frames import store
from ledgermill.llm.jaccard import drop_near_duplicates
from ledgermill.llm.language import fit_language_model, filter_by_language
from ledgermill.llm.pseudonyms import pseudonymize
from ledgermill.llm.queries import get_pseudonym_key, tokenize_with_round_trip_check
from ledgermill.llm.tables import DOCUMENTS, read_benchmark
from ledgermill.workspace import create_scratch_folder, scratch_scope

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labelled languages with at least 90% confidence.

    The model is fitted on a bounded sample of the labels in ``lang``, and ``source`` is used as the
    host. Empty documents fail the threshold. If there are no labels, all documents are kept.
    """
    docs = docs.select(*_COLUMNS)
    return filter_by_language(
        docs, fit_language_model(docs), host=col("source"), min_confidence=0.9
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping the lowest id per group.

    Texts without words are never grouped and are kept. Duplicate rows are collapsed into one, and
    rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(*_COLUMNS), n=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a 10-word span with a benchmark item. Keep null and empty texts."""
    return drop_contaminated(
        docs.select(*_COLUMNS), read_benchmark(spark, sf_dir), window=10
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the modified texts."""
    pseudonymized_df = pseudonymize(docs.select(*_COLUMNS), get_pseudonym_key(spark))
    n_chars = when(col("n_pseudonyms") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).select(*_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as SentencePiece ids with a round-trip check. Null or empty texts get no ids."""
    return tokenize_with_round_trip_check(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing to Parquet between stages."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in PIPELINE_STAGES[:-1]:
        output_dir = create_scratch_folder(spark)
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), output_dir)
    return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)
