"""Pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve
the columns of ``docs``. See the underlying operators for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from airledger.llm.exact_dedup import drop_exact_duplicates
from airledger.llm.frames import stored
from airledger.llm.jaccard_join import drop_near_duplicates
from airledger.llm.mixing import mix
from airledger.llm.pieces import encode
from airledger.llm.quality_rules import drop_low_quality
from airledger.llm.queries import (
    MAX_COPIES,
    MIX_VOLUME,
    load_production_model,
    assign_source_weights,
)
from airledger.llm.tables import read_corpus_table
from airledger.sources.scratch import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or match no language reference."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words. Copies keep their ID."""
    return mix(docs, assign_source_weights(docs), MIX_VOLUME, MAX_COPIES)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return encode(docs, load_production_model(spark)).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and read back. It is deleted once the
    next stage's output has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for name, stage in STAGES:
        with scratch:
            scratch = Scratch(spark, name)
            docs = stored(stage(spark, docs, sf_dir), scratch)
    return docs
