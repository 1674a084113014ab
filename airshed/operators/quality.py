"""Row-level data quality rules that either drop failing rows or only count them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)


class Rule(NamedTuple):
    """A SQL condition that valid rows must satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: Literal["drop", "monitor"]

    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the rule and is never null."""
        return expr(f"({self.condition}) IS NOT TRUE")


LIVE_RULES = (
    Rule("valid_station", "station IS NOT NULL", "drop"),
    Rule("valid_pollutant", "pollutant_id IS NOT NULL", "drop"),
    Rule(
        "valid_coordinates", "latitude IS NOT NULL AND longitude IS NOT NULL", "monitor"
    ),
)


def is_rejected(rules: Sequence[Rule] = LIVE_RULES) -> Column:
    """Return a predicate that is true for rows that fail any drop rule."""
    return reduce(
        or_, [rule.fails() for rule in rules if rule.action == "drop"], lit(False)
    )


def filter_accepted(
    records: DataFrame, rules: Sequence[Rule] = LIVE_RULES
) -> DataFrame:
    """Return the rows that pass every drop rule."""
    return records.filter(~is_rejected(rules))


def filter_rejected(
    records: DataFrame, rules: Sequence[Rule] = LIVE_RULES
) -> DataFrame:
    """Return the rows that ``filter_accepted`` excludes, listing the drop rules they fail in ``failed_rules``."""
    failed_rule_names = [
        when(rule.fails(), rule.name) for rule in rules if rule.action == "drop"
    ]
    return records.filter(is_rejected(rules)).withColumn(
        "failed_rules", concat_ws(",", *failed_rule_names)
    )


def observe_rule_failures(
    records: DataFrame,
    rules: Sequence[Rule] = LIVE_RULES,
    observation: Observation | str = "quality",
) -> DataFrame:
    """Attach observed metrics for the total ``records`` count and per-rule failures, avoiding a second pass."""
    failure_counts = [count_if(rule.fails()).alias(rule.name) for rule in rules]
    return records.observe(observation, count("*").alias("records"), *failure_counts)


def rule_counts(
    records: DataFrame, keys: Sequence[str], rules: Sequence[Rule] = LIVE_RULES
) -> DataFrame:
    """Count ``passed`` and ``failed`` rows per key and rule, evaluating every rule before any row is dropped."""
    rule_results = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.action).alias("action"),
            count_if(~rule.fails()).alias("passed"),
            count_if(rule.fails()).alias("failed"),
        )
        for rule in rules
    ]
    return (
        records.groupBy(*keys)
        .agg(array(*rule_results).alias("verdicts"))
        .select(*keys, inline("verdicts"))
    )
