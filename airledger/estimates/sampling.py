"""Exact-size stratified sampling that avoids a full sort of each stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lit, row_number, sqrt, xxhash64

from airledger.functions.punctuality import row_count
from airledger.operators.joins import join_groups
from airledger.sources.scratch import snapshot


def physical_row_key() -> Column:
    """Return a unique key for each Parquet row, including duplicates, regardless of how the scan is split."""
    return expr("struct(_metadata.file_name, _metadata.file_size, _metadata.row_index)")


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_key: str,
    one_in: int = 100,
    seed: int = 0,
    margin: float = 8,
) -> DataFrame:
    """Sample one in ``one_in`` rows per stratum, rounded up, and add ``stratum_rows`` and ``weight``.

    The unique column ``row_key`` is hashed to a value between 0 and 1, and the rows with the lowest
    values are selected, so the sample is uniform within each stratum and reproducible.

    Each stratum's cutoff falls close to its expected value (Meng, "Scalable Simple Random Sampling
    and Stratified Sampling"). Rows more than ``margin`` standard deviations below that value are
    accepted outright, and those as far above it are rejected. Only the waitlist in between is sorted,
    and its size is on the order of the square root of the sample size. If any stratum's cutoff falls
    outside these bounds, the selection is retried with double the margin.
    """
    stratum_sizes = snapshot(
        df.groupBy(*strata)
        .agg(row_count().alias("stratum_rows"))
        .withColumn("wanted", expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
    )
    uniform_hash = xxhash64(lit(seed), row_key) / 2.0**64 + 0.5
    with_expected_rank = join_groups(df, stratum_sizes, strata).withColumn(
        "place", uniform_hash * col("stratum_rows")
    )
    cutoff_offset = col("place") - col("wanted")
    while True:
        tolerance = margin * (sqrt("wanted") + margin)
        candidates = snapshot(
            with_expected_rank.filter(cutoff_offset <= tolerance).withColumn(
                "won", cutoff_offset < -tolerance
            )
        )
        counts = candidates.groupBy(*strata).agg(
            count_if("won").alias("winners"), row_count().alias("listed")
        )
        stratum_stats = join_groups(stratum_sizes, counts, strata, "left")
        if stratum_stats.filter(
            "listed IS NULL OR wanted NOT BETWEEN winners AND listed"
        ).isEmpty():
            break
        margin *= 2
    waitlist_rank = row_number().over(
        Window.partitionBy(*strata).orderBy("place", row_key)
    )
    waitlist = join_groups(candidates.filter("NOT won"), counts, strata).withColumn(
        "queue", waitlist_rank
    )
    accepted_from_waitlist = waitlist.filter("winners + queue <= wanted").select(
        *candidates.columns
    )
    return (
        candidates.filter("won")
        .unionByName(accepted_from_waitlist)
        .withColumn("weight", col("stratum_rows") / col("wanted"))
        .drop("wanted", "place", "won")
    )
