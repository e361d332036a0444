"""Estimate each airport's departure delay per mm of precipitation and per km/h of wind speed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, sqrt

from airledger.functions.punctuality import row_count
from airledger.operators.cleaning import drop_nulls

# Single-letter aliases that name the centred cross-product sums, e.g. pw is precipitation times wind speed.
_VARIABLES = {"p": "o_prcp", "w": "o_wspd", "d": "dep_delay"}
_PRODUCTS = ("pp", "pw", "ww", "pd", "wd", "dd")


def fit_airport_models(
    flights: DataFrame, min_flights: int = 30, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of departure delay on precipitation and wind speed for each origin.

    With two predictors there is a closed-form solution in the means and co-moments, so a single
    aggregation fits all airports without collecting any airport's flights.
    """
    moments = (
        drop_nulls(flights, "origin", *_VARIABLES.values())
        .groupBy("origin")
        .agg(
            row_count().alias("flights"),
            *(
                expr(f"avg({name}) AS mean_{alias}")
                for alias, name in _VARIABLES.items()
            ),
            *(
                expr(
                    f"covar_pop({_VARIABLES[x]}, {_VARIABLES[y]}) * count(*) AS {x}{y}"
                )
                for x, y in _PRODUCTS
            ),
        )
        .filter(col("flights") >= min_flights)
    )
    pp, pw, ww, pd, wd, dd = map(col, _PRODUCTS)
    determinant = (pp + penalty) * (ww + penalty) - pw * pw
    slopes = {
        "prcp_slope": ((ww + penalty) * pd - pw * wd) / determinant,
        "wspd_slope": ((pp + penalty) * wd - pw * pd) / determinant,
    }
    beta_p, beta_w = map(col, slopes)
    squared_error = (
        dd - beta_p * pd - beta_w * wd - penalty * (beta_p * beta_p + beta_w * beta_w)
    )
    return moments.withColumns(slopes).select(
        "origin",
        "flights",
        expr("mean_d - prcp_slope * mean_p - wspd_slope * mean_w AS intercept"),
        *slopes,
        sqrt(greatest(squared_error, lit(0.0)) / col("flights")).alias("rmse"),
    )
