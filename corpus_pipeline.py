"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes a session, the output of the previous stage, and the input table directory. All
stages but the last preserve the input schema, regardless of the names of any extra columns. Every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from playmart.llm import bpe, decontamination, quality_classifier, secret_scan, simhash
from playmart.llm.queries import read_table, read_training_labels
from playmart.session import prepare, checkpoint_to_parquet


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest the columns other than ``text`` in a ``record`` struct to avoid name collisions."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("record"))


def _unnest_metadata(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Undo ``_nest_metadata`` with ``text_col`` as the text, updating ``n_chars`` if it differs."""
    record = col("record").withField("text", col(text_col))
    record_schema = df.schema["record"].dataType
    if "n_chars" in record_schema.names:
        length = F.length(text_col).cast(record_schema["n_chars"].dataType)
        n_chars = when(col(text_col) != col("text"), length).otherwise(
            col("record.n_chars")
        )
        record = record.withField("n_chars", n_chars)
    return df.select(record.alias("record")).select("record.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality classifier trained on ``labels``.

    Null and empty texts get the model's bias as their score, and duplicate rows get the same
    prediction. Nothing is dropped unless the labels include both positive and negative examples.
    """
    model = quality_classifier.fit(docs, read_training_labels(spark, sf_dir))
    return _unnest_metadata(
        quality_classifier.classify(_nest_metadata(docs), model).filter("predicted = 1")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates.

    Exact duplicates are removed too, and all null, empty and blank texts form one cluster.
    """
    prepare(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove ``benchmark`` passages from the rest.

    Null and empty texts are unchanged, and duplicate rows are treated identically.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(_nest_metadata(docs), benchmark)
    return _unnest_metadata(flagged_df.filter(~col("contaminated")), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a marker. No document is dropped, and a null text stays null."""
    return _unnest_metadata(
        secret_scan.find_secrets(_nest_metadata(docs)), "redacted_text"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes.

    Null and empty texts have no tokens. Duplicate rows are preserved; other columns are dropped.
    """
    return bpe.round_trip(docs.select("doc_id", "text"), bpe.read_ranks()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to ``documents``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
