"""Bayesian language identification that combines four signals.

    P(lang | page) ~ P(lang | host) P(text | lang) P(markup | lang) P(tld | lang)

For long texts, the text likelihood dominates. Short or ambiguous texts are resolved by the page's
declared language, its top-level domain (TLD) and the other pages on the same host.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    row_number,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from ledgermill.llm.arrays import lengths_to_offsets, flat_bytes, build_list_array
from ledgermill.llm.frames import (
    ROW_KEY,
    row_key,
    store,
    to_utf8_bytes,
    with_lookup_columns,
)
from ledgermill.llm.markup import (
    extract_declared_language,
    extract_url_host,
    extract_visible_text,
)
from ledgermill.llm.words import ALPHABETIC_TABLE
from ledgermill.operators.keys import skew_safe_join, deduplicate_by_key

UNDETERMINED = "und"

# Top-level domains with a single dominant language.
TLDS_BY_LANGUAGE = {
    "ar": ("ae", "eg", "sa"),
    "de": ("at", "de", "li"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("ao", "br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Likelihood ratios applied to a language that matches the page's declaration or its TLD.
_DECLARATION_ODDS, _SUFFIX_ODDS = 20.0, 6.0
# Pseudocount, in pages, for smoothing host priors toward the domain and domains toward the corpus.
_PRIOR_STRENGTH = 10.0
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)\z"

_BUCKET_BITS = 16
_MAX_LANGUAGES = 256
# Assumed fraction of each language's trigrams that come from names, codes and foreign words.
_NOISE = 0.05
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random text, per language and hashed trigram."""

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, docs_per_language: int = 2000
) -> LanguageModel:
    """Fit a byte trigram model on up to ``docs_per_language`` rows (``text``, ``lang``) per label.

    Rows are sampled by text hash, so the model is independent of row order. Rows without a label
    or text are ignored. The model uses 256 KB per language and supports up to 256 languages.
    """
    labelled_df = labelled_df.select("lang", "text").filter(col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} language labels.")
    languages = tuple(sorted(doc_counts))
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    if languages:
        lang_index = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
        fractions = lit(
            [2 * docs_per_language / doc_counts[language] for language in languages]
        )
        sample_key = pmod(xxhash64("text"), 1 << 53) / (1 << 53)
        sample_df = (
            labelled_df.filter(sample_key < get(fractions, lang_index))
            .select(
                lang_index.alias("number"),
                to_utf8_bytes("text").alias("text"),
                sample_key.alias("draw"),
            )
            .distinct()
            .withColumn(
                "rank", row_number().over(Window.partitionBy("number").orderBy("draw"))
            )
            .filter(col("rank") <= docs_per_language)
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_trigrams, "cell bigint, n bigint"
        )
        cell_counts = (
            partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    lift = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1e-9)
    return LanguageModel(
        languages, np.log((1 - _NOISE) * lift + _NOISE).astype(np.float32)
    )


def _iter_trigram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of letter-centred trigrams in chunks, with each text's offsets."""
    data, offsets = flat_bytes(texts)
    for start in range(0, len(data), _BATCH_BYTES):
        stop = min(start + _BATCH_BYTES, len(data))
        padded = (
            b" " * (start == 0) + data[max(start - 1, 0) : stop + 1].tobytes() + b" "
        )
        normalized = np.frombuffer(padded.translate(ALPHABETIC_TABLE), np.uint8)
        left, middle, right = (
            normalized[i : i + stop - start].astype(np.uint32) for i in range(3)
        )
        left[offsets[(offsets >= start) & (offsets < stop)] - start] = ord(" ")
        right[offsets[(offsets > start) & (offsets <= stop)] - start - 1] = ord(" ")
        letter_positions = np.flatnonzero(middle != ord(" "))
        hashes = (left << 16 | middle << 8 | right)[letter_positions] * np.uint32(
            0x9E3779B1
        )
        yield (hashes >> 32 - _BUCKET_BITS).astype(np.intp), np.searchsorted(
            letter_positions, offsets - start
        )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_offsets = batch["number"].to_numpy().astype(np.int64) << _BUCKET_BITS
        counts = np.zeros(lang_offsets.max() + (1 << _BUCKET_BITS), np.int64)
        for buckets, text_offsets in _iter_trigram_buckets(batch["text"]):
            np.add.at(
                counts, np.repeat(lang_offsets, np.diff(text_offsets)) + buckets, 1
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})


def _compute_likelihoods(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Return P(text | language) for each language and for ``und``, normalized to sum to 1."""
    scores = np.zeros((len(texts), len(weights) + 1))
    has_letters = np.zeros(len(texts), bool)
    for buckets, offsets in _iter_trigram_buckets(texts):
        nonempty = np.flatnonzero(np.diff(offsets))
        has_letters[nonempty] = True
        for lang_index, lang_weights in enumerate(weights):
            scores[nonempty, lang_index] += np.add.reduceat(
                lang_weights[buckets], offsets[nonempty], dtype=float
            )
    scores[~has_letters, :-1] = -np.inf
    # Each letter appears in three trigrams, so divide by 3 to correct for overcounting.
    likelihoods = np.exp((scores - scores.max(axis=1, keepdims=True)) / 3)
    likelihoods /= likelihoods.sum(axis=1, keepdims=True)
    return build_list_array(
        likelihoods.ravel(),
        lengths_to_offsets(np.full(len(texts), likelihoods.shape[1])),
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    text: Column | None = None,
    host: Column | None = None,
    declared_lang: Column | None = None,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``language``, its posterior as ``confidence``, and the text-only ``text_language``.

    ``text`` defaults to the column of that name. ``host`` can be any source identifier, and
    ``declared_lang`` is a language code; missing, null or unknown values provide no evidence. Rows
    with the same ``host`` and ``key_columns`` values are duplicates: they get the same prediction
    and count once in the priors. Each row's prior is estimated from all other rows (leave-one-out).

    Text that is null, has no letters or resembles none of the model's languages is labelled
    ``und``. Ties go to the language that sorts first.
    """
    key = row_key(*key_columns, _empty_if_null(host))
    return with_lookup_columns(
        df, key, _predict_languages(df, model, key, text, host, declared_lang), ROW_KEY
    )


def _empty_if_null(column: Column | None) -> Column:
    return lit("") if column is None else coalesce(column, lit(""))


def _predict_languages(
    df: DataFrame,
    model: LanguageModel,
    key: list[Column],
    text: Column | None = None,
    host: Column | None = None,
    declared_lang: Column | None = None,
) -> DataFrame:
    """Return one prediction per key. Texts are scored map-side to avoid shuffling them."""
    broadcast_weights = df.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return _compute_likelihoods(texts, broadcast_weights.value)

    evidence_df = df.select(
        *key,
        _empty_if_null(host).alias("host"),
        _empty_if_null(declared_lang).alias("declared"),
        score_texts(to_utf8_bytes("text" if text is None else text)).alias("text"),
    )
    evidence_df = store(deduplicate_by_key(evidence_df, ROW_KEY))
    classes = [*model.languages, UNDETERMINED]
    return _compute_posteriors(_with_priors(evidence_df, len(classes)), classes)


def identify_page_languages(pages_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Run ``identify_languages`` with all signals extracted from ``url`` and ``html``."""
    host = regexp_replace(extract_url_host("url"), r"^.*@|\.?(:[0-9]*)?\z", "")
    text = extract_visible_text("html")
    declared_lang = extract_declared_language("html")
    return identify_languages(
        pages_df, model, text, host, declared_lang, ("url", "html")
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    host: Column | None = None,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` with at least ``min_confidence``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged. A model
    with no languages cannot classify anything, so all rows are kept.
    """
    if not model.languages:
        return docs_df
    key = row_key("doc_id", "text", _empty_if_null(host))
    is_accepted = col("language").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted &= col("confidence") >= min_confidence
    rejected_df = store(
        _predict_languages(docs_df, model, key, host=host)
        .filter(~is_accepted)
        .select(*ROW_KEY)
    )
    return with_lookup_columns(docs_df, key, rejected_df, ROW_KEY, "left_anti")


def _with_priors(evidence_df: DataFrame, n_classes: int) -> DataFrame:
    """Add soft language counts at the host, domain and corpus levels to each row."""

    def sum_elementwise(column: str) -> Column:
        # Sum as decimals so the result does not depend on aggregation order.
        counts = (col(column)[i].cast("decimal(28, 12)") for i in range(n_classes))
        return array(
            *(coalesce(F.sum(count).cast("double"), lit(0.0)) for count in counts)
        )

    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 0), lit("")), "host"
    )
    hosts_df = evidence_df.groupBy("host").agg(sum_elementwise("text").alias("on_host"))
    hosts_df = store(hosts_df.withColumn("domain", domain))
    domains_df = hosts_df.groupBy("domain").agg(
        sum_elementwise("on_host").alias("in_domain")
    )
    corpus_counts = hosts_df.agg(sum_elementwise("on_host")).first()[0]
    counts_df = skew_safe_join(
        evidence_df, skew_safe_join(hosts_df, domains_df, ["domain"]), ["host"]
    )
    return counts_df.withColumn("in_corpus", lit(corpus_counts))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_posteriors(counts_df: DataFrame, classes: list[str]) -> DataFrame:
    labels = lit(classes)
    text_likelihoods = col("text")

    def smooth_priors(level: str) -> Column:
        def smooth_class_prior(parent_prior: Column, i: Column) -> Column:
            leave_one_out_count = greatest(
                col(level)[i] - text_likelihoods[i], lit(0.0)
            )
            return (leave_one_out_count + _PRIOR_STRENGTH * parent_prior) / (
                col("pages") - 1 + _PRIOR_STRENGTH
            )

        return transform("prior", smooth_class_prior)

    counts_df = counts_df.withColumn("prior", lit([1 / len(classes)] * len(classes)))
    for level in ("in_corpus", "in_domain", "on_host"):
        counts_df = counts_df.withColumn("pages", _total(col(level)))
        counts_df = counts_df.withColumn("prior", smooth_priors(level))

    def compute_joint_score(prior: Column, i: Column) -> Column:
        markup_ratio = when(col("declared") == labels[i], _DECLARATION_ODDS).otherwise(
            1.0
        )
        tld_ratio = when(col("of_suffix") == labels[i], _SUFFIX_ODDS).otherwise(1.0)
        return prior * text_likelihoods[i] * markup_ratio * tld_ratio

    def get_top_label(scores: Column) -> Column:
        return labels[(array_position(scores, array_max(scores)) - 1).cast("int")]

    pairs = [
        (tld, language) for language, tlds in TLDS_BY_LANGUAGE.items() for tld in tlds
    ]
    language_by_tld = map_from_arrays(
        *(lit(list(items)) for items in zip(*pairs, strict=True))
    )
    tld_language = try_element_at(
        language_by_tld, regexp_extract("host", r"\.([^.]+)\z", 1)
    )
    joint_scores = col("joint")
    scored_df = counts_df.withColumn("of_suffix", tld_language).withColumn(
        "joint", transform("prior", compute_joint_score)
    )
    return scored_df.select(
        *ROW_KEY,
        get_top_label(joint_scores).alias("language"),
        (array_max(joint_scores) / _total(joint_scores)).alias("confidence"),
        get_top_label(text_likelihoods).alias("text_language"),
    )
