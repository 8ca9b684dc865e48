"""Jobs that run each corpus operator on a full table in a data directory, using production settings."""

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2, size

from evenkeel.llm.classifiers.domains import fit_domain_model
from evenkeel.llm.classifiers.quality import fit_quality_model, predict_quality
from evenkeel.llm.classifiers.toxicity import fit_severity_model, predict_severity
from evenkeel.llm.common.frames import text_or_empty
from evenkeel.llm.dedup.embeddings import find_similar_vectors
from evenkeel.llm.dedup.exact import find_exact_duplicates
from evenkeel.llm.dedup.jaccard import find_near_duplicates
from evenkeel.llm.dedup.passages import remove_repeated_passages
from evenkeel.llm.mixing import Mixture, assign_sampling_rates, fit_mixture
from evenkeel.llm.tokens.counts import count_tokens
from evenkeel.llm.tokens.pieces import encode_pieces
from evenkeel.llm.warc.pages import build_page_records, read_pages
from evenkeel.llm.warc.source import write_warc
from evenkeel.storage.scratch import get_checkpoint_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.7
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
# Weight each source by its token count raised to this power, so that very large sources do not dominate.
SOURCE_EXPONENT = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are excluded from classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_and_score_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Column:
    """Fit a quality model on the labelled ``docs`` outside the holdout split and return its score column."""
    return predict_quality(
        fit_quality_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out())
        )
    )


def fit_language_mixture(docs: DataFrame) -> Mixture:
    """Fit sampling rates to meet ``LANGUAGE_WEIGHTS`` and rebalance sources. Language tags are only training labels."""
    classifier = fit_domain_model(docs, docs, list(LANGUAGE_WEIGHTS), label_col="lang")
    return fit_mixture(
        docs, classifier, LANGUAGE_WEIGHTS, source_exponent=SOURCE_EXPONENT
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs, their count, and whether they decode to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets ``MIN_QUALITY_SCORE``."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        fit_and_score_quality(spark, docs, data_dir).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ID in its group of exact duplicates."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared checkpoint directory, then read them back and return their metadata."""
    archive = get_checkpoint_folder(spark).claim(f"archive-{uuid4().hex}")
    payload_stats = expr(
        "struct(bigint(octet_length(payload)) as payload_bytes, sha1(payload) as payload_digest)"
    )
    try:
        write_warc(
            build_page_records(read_table(spark, data_dir, "pages")), archive.path
        )
        pages_df = read_pages(spark, archive.path, payload_stats)
    finally:
        archive.discard()
    return pages_df.select("page_id", "content.*", "record_type", "refers_to", "url")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at a cosine threshold of 0.93."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, group_col="label"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte passages and return each document's removal counts and remaining text digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    n_bytes = octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and number of copies in the mixture."""
    docs = read_table(spark, data_dir, "documents")
    rates_df = assign_sampling_rates(docs, fit_language_mixture(docs))
    return rates_df.select(
        "doc_id", "source", "lang", "n_tokens", "posteriors", "rate", "copies"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and grade from 0 (clean) to 3, and its probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_severity_model(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out()),
        split_top_grade=3,
    )
    predictions_df = docs.select(
        "doc_id", predict_severity(model).alias("s"), held_out().alias("held_out")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "s.grade > 0 as toxic",
        "s.score",
        "s.expected as expected_severity",
        "s.grade",
        "held_out",
    )


JOBS = (
    sentence_pieces,
    quality_scores,
    exact_dedup,
    warc_round_trip,
    jaccard_join,
    embedding_dedup,
    passage_dedup,
    token_counts,
    source_mixing,
    toxicity_grades,
)
