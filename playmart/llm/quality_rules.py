"""Quality filters based on word count, repetition and per-language perplexity bounds.

Each text is scored against the rest of the corpus, excluding its own duplicates. Perplexity far
above the typical value for its language indicates noise; far below indicates boilerplate.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lit,
    log,
    min_by,
    percentile,
    sqrt,
    try_divide,
)

from playmart.llm import arrays, bigrams, families, kneser_ney, leave_one_out
from playmart.llm.blocks import map_blocks
from playmart.llm.texts import Texts, Words
from playmart.llm.token_blocks import store_corpus
from playmart.operators.joins import lookup_join
from playmart.session import finished_step

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)

# In nats. Prevents the bounds from collapsing for a language with few or very similar texts.
_MIN_SPREAD = 0.25
_LOWER_TAIL = 0.05
_TAIL_TO_QUARTILE_RATIO = NormalDist().inv_cdf(0.25) / NormalDist().inv_cdf(_LOWER_TAIL)
# About two standard deviations of one word's log-probability. The mean over a short text is noisy.
_WORD_NOISE = 8.0
# Word hashes are already well mixed, so n-grams use a plain polynomial hash with this odd base.
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    padded_hashes = np.pad(word_hashes, (0, REPEAT_WINDOW))
    ngram_hashes = words.owners.astype(np.uint64)
    for i in range(REPEAT_WINDOW):
        ngram_hashes *= _ROLLING_HASH_BASE
        ngram_hashes += padded_hashes[i : i + len(words)]
    starts = words.windows(REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes := ngram_hashes[starts])
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    new_word_counts = np.diff(starts, prepend=-REPEAT_WINDOW).clip(max=REPEAT_WINDOW)
    return arrays.segment_sums(new_word_counts, np.searchsorted(starts, words.offsets))


def _compute_text_metrics(texts: Texts, words: Words, hashes: np.ndarray) -> list:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    return [
        words.counts,
        arrays.segment_sums(words.ends - words.starts, words.offsets)
        - count_per_text(~texts.character_starts()),
        count_per_text(texts.among(SYMBOLS)),
        [_count_duplicate_lines(text) for text in texts.byte_strings()],
        _count_repeated_ngram_words(words, hashes),
    ]


def _with_base_failed_flag(metrics_df: DataFrame) -> DataFrame:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return metrics_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and a ``base_failed`` flag to ``docs``.

    Words are split on ASCII whitespace, and null text has none. ``word_chars`` counts code points
    in words, ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated n-grams of
    length ``REPEAT_WINDOW``. A text fails if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` percent of them are repeated.
    """

    def compute_metrics(strings: pa.Array) -> list:
        words = Words(texts := Texts(strings))
        return _compute_text_metrics(texts, words, bigrams.hash_words(words))

    return _with_base_failed_flag(
        map_blocks(docs, ["text"], compute_metrics, _METRICS_SCHEMA)
    )


def compute_perplexity_bounds(scored_df: DataFrame, fence: float) -> DataFrame:
    """Compute ``lower`` and ``upper`` perplexity bounds for each ``lang``.

    Each bound is ``fence`` spreads from the median log-perplexity, counting each ``family`` once.
    The upper spread is the distance to the third quartile. Good texts that quote a shared passage
    form a long lower tail, so the lower spread uses the ``_LOWER_TAIL`` quantile instead, scaled so
    that both spreads are equal for a normal distribution. If more than that fraction of a
    language's families are boilerplate, they are treated as typical of the language.
    """
    log_perplexity = F.round(log(min_by("perplexity", "text_hash")), 2).alias("nats")
    histogram = (
        scored_df.groupBy("lang", "family")
        .agg(log_perplexity)
        .groupBy("lang", "nats")
        .count()
    )
    quantiles = _LOWER_TAIL, 0.5, 0.75
    lower_tail, median, upper_quartile = (
        percentile("nats", q, col("count")) for q in quantiles
    )
    spreads = (median - lower_tail) * _TAIL_TO_QUARTILE_RATIO, upper_quartile - median
    lower_margin, upper_margin = (
        fence * greatest(spread, lit(_MIN_SPREAD)) for spread in spreads
    )
    return histogram.groupBy("lang").agg(
        exp(median - lower_margin).alias("lower"),
        exp(median + upper_margin).alias("upper"),
    )


def evaluate_quality(
    docs: DataFrame, fence: float = 4.0, model: kneser_ney.BigramModel | None = None
) -> DataFrame:
    """Return ``doc_id``, quality metrics, perplexity, its bounds and ``kept`` for each input row.

    The language model counts each family of exact and near duplicates in ``docs`` once, and each
    text is scored with its own family left out. ``compute_perplexity_bounds`` runs on all texts
    that pass the base rules. A document is kept if it passes those rules and falls within its
    language's bounds, which are widened for short texts. Documents without a ``lang`` share one set
    of bounds. Documents with no words fail and have no perplexity. Duplicate rows get identical
    results, other columns are dropped, and empty input returns no rows.

    Pass a ``model`` fitted on another corpus, such as a trusted one, to score with it instead.
    """
    docs = docs.select("doc_id", "lang", "text").fillna({"lang": ""})
    corpus = store_corpus(docs, _compute_text_metrics, _METRICS_SCHEMA)
    metrics_df = finished_step(_with_base_failed_flag(families.with_families(corpus)))
    if model:
        scores = kneser_ney.compute_perplexities(docs, model)
    else:
        scores = leave_one_out.perplexities(corpus.blocks, metrics_df)
    scored_df = finished_step(
        lookup_join(metrics_df, scores, scores.drop("perplexity").columns)
    )

    bounds_df = compute_perplexity_bounds(scored_df.filter(~col("base_failed")), fence)
    tolerance_factor = exp(try_divide(lit(_WORD_NOISE), sqrt("n_words")))
    lower = col("lower") / tolerance_factor
    upper = col("upper") * tolerance_factor
    return lookup_join(scored_df, bounds_df, ["lang"]).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~col("base_failed") & col("perplexity").between(lower, upper)).alias("kept"),
        "perplexity",
        lower.alias("lower"),
        upper.alias("upper"),
    )
