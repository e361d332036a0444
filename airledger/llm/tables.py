"""Reader for the corpus tables, each stored as ``NAME.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) or ``pages``."""
    return spark.read.parquet(get_table_path(data_dir, name))
