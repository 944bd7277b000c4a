"""Queries that run each operator on a full source table with production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    octet_length,
    sha2,
    size,
    sort_array,
)

from ledgermill.llm.decontamination import find_benchmark_matches
from ledgermill.llm.frames import to_utf8_bytes
from ledgermill.llm.jaccard import JaccardJoin
from ledgermill.llm.language import fit_language_model, identify_page_languages
from ledgermill.llm.licenses import scan_licenses
from ledgermill.llm.markup import extract_visible_text
from ledgermill.llm.neighbours import build_index, search_index
from ledgermill.llm.piece_model import load_piece_model
from ledgermill.llm.pieces import encode_pieces
from ledgermill.llm.pseudonyms import pseudonymize
from ledgermill.llm.repeats import remove_duplicate_substrings
from ledgermill.llm.tables import DOCUMENTS, PAGES, read_benchmark, read_embeddings
from ledgermill.llm.token_counts import count_tokens
from ledgermill.llm.url_filter import Rule, count_words, classify_urls

logger = logging.getLogger(__name__)

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

PIECE_MODEL = "piece_bpe_32k.model"

# Spark redacts config values whose key contains "secret".
PSEUDONYM_KEY_CONF = "spark.ledgermill.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "for trial runs only"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and return a public default if unset."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can undo the pseudonyms.", PSEUDONYM_KEY_CONF
        )
    return key or _INSECURE_DEFAULT_KEY


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by URL, segmenting URLs with word counts from the page text."""
    pages = PAGES.read(spark, source)
    word_counts = count_words(pages.select(extract_visible_text("html").alias("text")))
    return classify_urls(pages, word_counts, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        "host_words",
        "path_words",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of 400 bytes or more."""
    return remove_duplicate_substrings(
        DOCUMENTS.read(spark, source), min_bytes=400
    ).select(
        "doc_id",
        octet_length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return JaccardJoin(DOCUMENTS.read(spark, source), n=4, threshold=0.85).groups()


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each page's language using a text model fitted on the labelled documents."""
    model = fit_language_model(DOCUMENTS.read(spark, source))
    predictions = identify_page_languages(PAGES.read(spark, source), model)
    return predictions.select("page_id", "language", "confidence", "text_language")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_embeddings(spark, source)
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def pseudonymized_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with personal data replaced by pseudonyms."""
    pseudonymized = pseudonymize(
        DOCUMENTS.read(spark, source), get_pseudonym_key(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_pseudonyms")


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns cover only ``firm`` detections."""
    scanned = scan_licenses(DOCUMENTS.read(spark, source))
    base_detections = F.filter("detections", lambda detection: detection.firm)
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark and the items it matches."""
    matches = find_benchmark_matches(
        DOCUMENTS.read(spark, source), read_benchmark(spark, source)
    )
    item_ids = sort_array(array_distinct(array_compact(col("matches")["item_id"])))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Return byte and token counts per document, flagging those over ``limit`` tokens."""
    token_counts = count_tokens(DOCUMENTS.read(spark, source), tokenizer)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_pieces(
    spark: SparkSession, source: str, tokenizer: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    return tokenize_with_round_trip_check(DOCUMENTS.read(spark, source), tokenizer)


def tokenize_with_round_trip_check(
    docs: DataFrame, tokenizer: str = PIECE_MODEL
) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``, treating null text as empty."""
    encoded = encode_pieces(docs, load_piece_model(tokenizer))
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")
