"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. All but the last preserve their input columns, including
extra columns of any name. Every stage reads untruncated text, treats null text as empty, accepts nulls in any
other column, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.llm import jobs
from evenkeel.llm.common.frames import materialize_and_clean_shuffle
from evenkeel.llm.dedup.exact import drop_exact_duplicates
from evenkeel.llm.dedup.jaccard import drop_near_duplicates
from evenkeel.llm.mixing import resample
from evenkeel.llm.tokens.pieces import encode_pieces


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold, including duplicate rows."""
    return docs.filter(
        jobs.fit_and_score_quality(spark, docs, sf_dir) >= jobs.MIN_QUALITY_SCORE
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID. Null text counts as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID per group. Texts without words never match."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the target language and source shares, using the input token count as the budget."""
    return resample(docs, jobs.fit_language_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of every row, including duplicates, with its SentencePiece IDs. Null text yields no IDs."""
    return encode_pieces(
        docs,
        jobs.resolve_tokenizer_path(jobs.PIECE_MODEL),
        keep=("doc_id", "lang", "source"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("jaccard_join", dedup_near),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in a data directory, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
