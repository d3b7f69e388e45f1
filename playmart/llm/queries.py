"""Named queries that run the corpus operators on a directory of ``<table>.parquet`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from playmart.llm import (
    bpe,
    collocations,
    decontamination,
    html_extraction,
    importance,
    personal_data,
    quality_classifier,
    quality_rules,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from playmart.session import new_scratch_path, prepare


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return prepare(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def _build_span_report(
    spans_df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return per-document counts and a hash of the ``base_kinds`` spans, and list all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col(spans_col)).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document for redaction or review.

    Email, IP address, card and phone number spans are counted and hashed; ``spans`` lists these
    and the less common kinds as ``kind:start:end``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = personal_data.find_personal_data(docs)
    return _build_span_report(
        pii_df, "personal_spans", ["email", "ip", "card", "phone"]
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, fence: float = 4.0
) -> DataFrame:
    """Flag the documents that pass the length, repetition and per-language perplexity filters."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality(docs, fence)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document.

    Spans matching known patterns are counted and hashed; ``spans`` lists these and random-looking
    tokens as ``kind:start:end``.
    """
    secrets_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(secrets_df, "secret_spans", ["assign", "access", "hex"])


def redaction_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after PII redaction, to budget a training run.

    The second count re-encodes only the ``n_reencoded`` characters around the ``n_edits`` edits.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = bpe.read_ranks(vocabulary)
    return token_counts.count_and_edit(
        docs, ranks, personal_data.redaction_edits
    ).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_redacted"),
        "n_edits",
        "n_reencoded",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words, radius)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 13
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark and flag contamination."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents into shard files with equal row counts and return a manifest.

    ``size`` is the text's length in bytes plus one for its separator. Sizes and checksums are
    computed from the written files.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_df = sharding.write_shards(
        docs, output_dir or new_scratch_path(spark, "shards"), shards, seed
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, holding out a third based on the CRC-32 of ``doc_id``."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier, score every document and flag those held out for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit(docs, read_training_labels(spark, data_dir))
    scored_df = quality_classifier.classify(docs, model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages, html_extraction.fit(pages)).drop("html")


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    round_trip_df = bpe.round_trip(docs, bpe.read_ranks(vocabulary))
    return round_trip_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    with_pairs: bool = False,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Weight each document by similarity to the benchmark and rank those sampled for training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted_df = importance.with_weights(
        docs, read_table(spark, data_dir, "benchmark"), with_pairs
    )
    return importance.draw(weighted_df, percent, seed=seed).drop("n_words")


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    longest: int = 3,
    least_count: int = 10,
    limit: int = 2000,
) -> DataFrame:
    """Return the top collocations for each language, ranked by association strength."""
    docs = read_table(spark, data_dir, "documents")
    return collocations.find_collocations(docs, longest, least_count, limit=limit)


def repeated_strings(
    spark: SparkSession, data_dir: str, window: int = repeats.WINDOW_BYTES
) -> DataFrame:
    """Count each document's bytes in long duplicate substrings and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, window).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        page_texts,
        quality_verdicts,
        quality_scores,
        near_duplicates,
        repeated_strings,
        benchmark_overlap,
        personal_data_report,
        secret_report,
        redaction_token_counts,
        token_round_trip,
        importance_sample,
        top_collocations,
        training_shards,
    )
}
