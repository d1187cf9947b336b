"""Per-channel rules for the allowed ranges of day, quantity and discount rate."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, first, raise_error, struct, when

from tallystar.model import INT, RATE, TEXT, build_schema
from tallystar.operators.joins import lookup_join
from tallystar.sources.literals import create_lookup_table

# A rule table has a name column, and `_min`, `_max` and `_step` columns for each field it constrains.
CHANNEL_RULE_SCHEMA = build_schema(
    channel_name=TEXT,
    **{
        f"{field}_{suffix}": data_type
        for field, data_type in (
            ("day", INT),
            ("quantity", INT),
            ("discount_rate", RATE),
        )
        for suffix in ("min", "max", "step")
    },
)

# Minimum, maximum and step for day, quantity and discount rate. A null name marks the default for other channels.
STANDARD_CHANNEL_RULES = (
    (
        "Wholesale",
        1,
        28,
        1,
        5,
        50,
        1,
        Decimal("0.080"),
        Decimal("0.179"),
        Decimal("0.001"),
    ),
    ("Online", 1, 28, 1, 1, 4, 1, Decimal("0.000"), Decimal("0.059"), Decimal("0.001")),
    (None, 1, 28, 1, 1, 3, 1, Decimal("0.000"), Decimal("0.059"), Decimal("0.001")),
)


def standard_channel_rules(spark: SparkSession) -> DataFrame:
    """Return the default channel rule table."""
    return create_lookup_table(spark, STANDARD_CHANNEL_RULES, CHANNEL_RULE_SCHEMA)


def with_rule(df: DataFrame, rules: DataFrame, join_key: str) -> DataFrame:
    """Add a `rule` struct holding the rule matched on `join_key`, falling back to the rule with a null key."""
    rule_struct = struct(*[column for column in rules.columns if column != join_key])
    unique_rule = when(
        count("*") > 1, raise_error(f"two rules have the same {join_key}")
    ).otherwise(first(rule_struct))
    rule_lookup = rules.groupBy(join_key).agg(unique_rule.alias("rule"))
    fallback = rule_lookup.filter(f"{join_key} IS NULL").select("rule").scalar()
    return lookup_join(df, rule_lookup, [join_key], "left").withColumn(
        "rule", coalesce("rule", fallback)
    )
