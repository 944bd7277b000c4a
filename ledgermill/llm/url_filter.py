"""URL filtering with explicit rules, falling back to a classifier over URL tokens.

Names such as ``bestcasinobonus`` are segmented into their most probable words by a unigram model.
Multinomial naive Bayes then scores the host and path tokens. Both models are DataFrames built by
aggregation and applied with joins, so neither has to fit on one machine.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    flatten,
    least,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from ledgermill.llm.frames import (
    ROW_KEY,
    row_key,
    store,
    with_struct_fields,
    with_lookup_columns,
)
from ledgermill.llm.markup import extract_url_host, extract_url_path
from ledgermill.operators.keys import skew_safe_join

# Hostname keywords of gambling, adult, pharmacy, tracking, spam and piracy sites.
BLOCKLIST_WORDS = (
    *(
        "bet",
        "bets",
        "betting",
        "casino",
        "casinos",
        "jackpot",
        "poker",
        "roulette",
        "slots",
    ),
    *(
        "adult",
        "camgirls",
        "escort",
        "escorts",
        "hentai",
        "nude",
        "porn",
        "porno",
        "xxx",
    ),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("backlinks", "payday", "phishing", "spam"),
    *("keygen", "torrent", "torrents", "warez"),
)

_URL_COLUMNS = ("host", "path")
_MAX_WORD_LETTERS = 24
# A DNS label has at most 63 characters. Longer letter runs in a path are split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each lowercased alphabetic ``word`` in ``text``."""
    words = texts.select(explode(split(lower("text"), r"\P{L}+")).alias("word"))
    valid_words = words.filter(length("word").between(1, _MAX_WORD_LETTERS))
    return valid_words.groupBy("word").agg(F.count("*").alias("n"))


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    blocklist_words: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Add a ``verdict`` column that classifies each ``url`` as allow or block.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the URL is blocked when its ``block_probability`` exceeds 0.5. The classifier is trained on
    ``examples`` (``url``, ``blocked``). If omitted, labels are derived from ``pages``: a URL is
    labelled blocked if a rule blocks it, or if no rule matches and its host contains one of
    ``blocklist_words``.

    Also adds ``host``, ``path``, the matching ``rule`` (or null), ``host_words`` and
    ``path_words``. A null URL, or one without ``://``, has an empty host and path and is classified
    by the class priors alone. Every row gets a verdict, and duplicate URLs count once in training.
    """
    host = extract_url_host("url").alias("host")
    path = extract_url_path("url").alias("path")
    urls = pages.select(host, path)
    if examples is not None:
        examples = examples.filter(col("blocked").isNotNull()).select(
            host, path, "blocked"
        )
        urls = urls.union(examples.select(*_URL_COLUMNS))
    key = row_key(*_URL_COLUMNS)
    rule = _match_longest_rule(rules)
    urls = store(urls.distinct().select("*", *key))
    tokenized = store(_tokenize_urls(urls, word_counts, blocklist_words))

    if examples is None:
        has_blocklist_word = arrays_overlap(
            "host_words", lit(list(blocklist_words)).cast("array<string>")
        )
        labels = urls.select(*ROW_KEY, (rule.verdict == "block").alias("blocked"))
        labelled = labels.join(tokenized, list(ROW_KEY))
        labelled = labelled.withColumn(
            "blocked", coalesce("blocked", has_blocklist_word)
        )
    else:
        labelled = (
            examples.select(*key, "blocked").distinct().join(tokenized, list(ROW_KEY))
        )
    scored = tokenized.join(
        _predict_block_probabilities(tokenized, labelled), list(ROW_KEY)
    )

    scored_pages = with_lookup_columns(
        with_struct_fields(pages, struct(host, path)), key, scored, ROW_KEY
    )
    prediction = when(col("block_probability") > 0.5, "block").otherwise("allow")
    return scored_pages.withColumns(
        {"rule": rule.rule, "verdict": coalesce(rule.verdict, prediction)}
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    cases = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        outcome = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases = cases.when(rule.fits(col("host"), col("path")), outcome)
    return cases


def _tokenize_urls(
    urls: DataFrame, word_counts: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Split each URL into host and path words, shuffling its key rather than the full URL."""
    host_names, path_names = (
        regexp_extract_all(lower(column), lit(_NAME_PATTERN), 0)
        for column in _URL_COLUMNS
    )
    names = urls.withColumn("n_host", size(host_names)).select(
        *ROW_KEY,
        "n_host",
        posexplode_outer(concat(host_names, path_names)).alias("place", "name"),
    )
    segmented = segment_names(
        names.select("name").dropna().distinct(), word_counts, known_words
    )

    def collect_words(condition: Column) -> Column:
        indexed_words = when(condition, struct("place", "words"))
        return flatten(sort_array(collect_list(indexed_words))["words"])

    is_host = col("place") < col("n_host")
    by_url = skew_safe_join(names, segmented, ["name"], "left").groupBy(*ROW_KEY)
    return by_url.agg(
        collect_words(is_host).alias("host_words"),
        collect_words(~is_host).alias("path_words"),
    )


def segment_names(
    names: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct ``name`` into its most probable ``words`` under the unigram model.

    Each of ``known_words`` has its count incremented by one. Out-of-vocabulary runs of letters are
    left unsplit.
    """
    known_word = explode(lit(list(known_words)).cast("array<string>")).alias("word")
    pseudocounts = names.sparkSession.range(1).select(known_word, lit(1).alias("n"))
    counts = store(word_counts.select("word", "n").union(pseudocounts))
    total = counts.agg(F.sum("n")).first()[0] or 1

    name_length = length("name")
    max_length = least(lit(_MAX_WORD_LETTERS), name_length - col("start"))
    substrings = (
        names.withColumn("start", explode(sequence(lit(0), name_length - 1)))
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .withColumn("word", substring("name", col("start") + 1, col("length")))
    )
    edge = when(col("n") > 0, struct("start", "length", "n"))
    lattices = skew_safe_join(substrings, counts, ["word"], "left").groupBy("name")

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                _viterbi(row["name"], row["edges"], total) for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
            )

    lattices = lattices.agg(collect_list(edge).alias("edges"))
    return lattices.mapInArrow(segment, "name string, words array<string>")


def _viterbi(name: str, edges: list[dict[str, int]], total: int) -> list[str]:
    """Return the most probable segmentation of ``name``.

    An out-of-vocabulary word gets the probability of a word seen once, divided by 26 per letter.
    """
    span_counts: dict[tuple[int, int], int] = {}
    for edge in edges:
        span = (edge["start"], edge["start"] + edge["length"])
        span_counts[span] = span_counts.get(span, 0) + edge["n"]

    def cost(start: int, end: int) -> float:
        count = span_counts.get((start, end))
        return math.log(total + 1) + (
            -math.log(count) if count else (end - start) * math.log(26)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + cost(start, end), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _predict_block_probabilities(
    tokenized: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Score URLs using naive Bayes with add-one smoothing. Host and path tokens are distinct."""
    blocked = col("blocked")
    class_count_exprs = [
        count_if(blocked).alias("block"),
        count_if(~blocked).alias("allow"),
    ]
    tokens = concat(
        "host_words", transform("path_words", lambda word: concat(lit("/"), word))
    )
    token_counts = labelled.select(blocked, explode(tokens).alias("token")).groupBy(
        "token"
    )
    token_counts = store(token_counts.agg(*class_count_exprs))
    class_counts = labelled.agg(*class_count_exprs).first()
    totals = token_counts.agg(
        *(F.sum(col(name) + 1).alias(name) for name in ("block", "allow"))
    ).first()

    ratio = (
        (col("block") + 1)
        / (col("allow") + 1)
        * (totals.allow or 1)
        / (totals.block or 1)
    )
    # Cast to decimal so that the result does not depend on summation order.
    weights = token_counts.select(
        "token", log(ratio).cast("decimal(18, 12)").alias("weight")
    )
    occurrences = tokenized.select(*ROW_KEY, explode_outer(tokens).alias("token"))
    log_likelihood_ratio = coalesce(F.sum("weight").cast("double"), lit(0.0))
    if class_counts.block and class_counts.allow:
        probability = 1 / (
            1
            + exp(
                -log_likelihood_ratio
                - math.log(class_counts.block / class_counts.allow)
            )
        )
    else:
        probability = lit(float(class_counts.block > 0))
    by_url = skew_safe_join(occurrences, weights, ["token"], "left").groupBy(*ROW_KEY)
    return by_url.agg(probability.alias("block_probability"))
