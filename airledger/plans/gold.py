"""The two published gold tables.

``customers`` has one row per month, route and carrier, with its metrics and lookup names. ``airline``
has the same rows with the five scores appended.
"""

from pyspark.sql import DataFrame

from airledger.operators.cleaning import cast_and_flag_flights
from airledger.operators.naming import Lookups, attach_names
from airledger.operators.scoring import add_scores
from airledger.operators.summary import summarize
from airledger.rules import STANDARD_RULES, Rules

CUSTOMERS_TABLE = "customers"
AIRLINE_TABLE = "airline"


def build_customers(
    raw: DataFrame, lookups: Lookups, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build the ``customers`` table in one scan and one shuffle, joining the lookups after aggregation."""
    return attach_names(summarize(cast_and_flag_flights(raw, rules)), lookups)


def build_airline(
    raw: DataFrame, lookups: Lookups, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build the ``airline`` table by adding scores to the output of ``build_customers``."""
    return add_scores(build_customers(raw, lookups, rules), rules.weights)
