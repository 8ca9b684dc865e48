"""Jobs that read the delivered files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.schema import DEBTS, FORMS
from evenkeel.sources.deliveries import parse_csv, parse_json, refused_json
from evenkeel.sources.tables import read_files


def scan_csv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered form files into unmodified string records with provenance columns."""
    return parse_csv(read_files(spark, data_dir, FORMS))


def scan_json_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered debt files into raw string records, accepting or rejecting each file in full."""
    return parse_json(read_files(spark, data_dir, DEBTS))


def list_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered debt files that ``scan_json_raw`` rejects, which their senders must resubmit."""
    return refused_json(read_files(spark, data_dir, DEBTS))
