"""Monthly sketches that can be stored and later merged without rereading the flights.

Sketches from separate deliveries can be appended to one table; they are merged by month at query time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    trunc,
    xxhash64,
)

from airledger.columns import FLIGHT_KEYS
from airledger.functions.dates import month_label, utc_day
from airledger.functions.punctuality import row_count
from airledger.operators.cleaning import drop_nulls

# A KLL sketch of this size has a rank error of about 0.25 percent and uses 25 kB.
QUANTILE_SKETCH_SIZE = 1000
# A HyperLogLog sketch with 2 ** 15 registers has a standard error of 0.6 percent and uses 32 kB.
DISTINCT_SKETCH_BITS = 15

QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
WHOLE_YEAR = 0
ALL_MONTHS = "all"


def sketch_delays(flights: DataFrame) -> DataFrame:
    """Build a KLL quantile ``sketch`` of arrival delays per destination and month."""
    return (
        drop_nulls(flights, "flight_date", "dest", "arr_delay")
        .groupBy("dest", "year", "month")
        .agg(kll_sketch_agg_double("arr_delay", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )


def delay_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate monthly quantiles from ``sketch_delays`` output, with yearly rollups as month ``WHOLE_YEAR``."""
    merged = (
        _add_rollup_rows(sketches, "month", WHOLE_YEAR)
        .groupBy("dest", "year", "month")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    metrics = {
        "flights": kll_sketch_get_n_double("sketch"),
        **{
            name: kll_sketch_get_quantile_double("sketch", lit(rank))
            for name, rank in QUANTILES.items()
        },
    }
    return merged.withColumns(metrics).drop("sketch")


def sketch_identities(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of flight keys per carrier and landing month."""
    return (
        drop_nulls(flights, *FLIGHT_KEYS)
        .groupBy(
            "op_carrier", trunc(utc_day("landed_at"), "month").alias("landing_month")
        )
        .agg(
            row_count().alias("rows_received"),
            hll_sketch_agg(xxhash64(*FLIGHT_KEYS), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
        .withColumn("landing_month", month_label("landing_month"))
    )


def distinct_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights per month from ``sketch_identities`` output, with an ``ALL_MONTHS`` rollup."""
    total_rows = F.sum("rows_received")
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), total_rows)
    return (
        _add_rollup_rows(sketches, "landing_month", ALL_MONTHS)
        .groupBy("op_carrier", "landing_month")
        .agg(total_rows.alias("rows_received"), estimate.alias("distinct_flights"))
    )


def _add_rollup_rows(
    sketches: DataFrame, key: str, rollup_value: int | str
) -> DataFrame:
    return sketches.withColumn(key, explode(array(key, lit(rollup_value))))
