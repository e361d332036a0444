"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64


def held_out() -> Column:
    """Return whether a document is in the holdout test set, a deterministic third of the corpus."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by ID hash and append their ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and conflicting
    labels resolve to 1. Only the sampled IDs are broadcast, and no text is shuffled.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.drop("label").join(broadcast(sampled_labels), "doc_id")
