"""Entity resolution for duplicate customer accounts, created when the same shop signs up more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    when,
)

from tradeloom.functions.text import clean_text
from tradeloom.operators.components import connected_components
from tradeloom.operators.joins import skew_join
from tradeloom.plans.rules import DEFAULT_RULES, ShopRules

PHONE_DIGITS = 10


def find_duplicate_groups(
    customers: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return each account with its ``group_id`` (the minimum id in its group) and ``group_size``.

    A group is a connected component of accounts linked by the same phone number, or the same name and postal code.
    """
    match_keys = array(
        phone_key(col("phone")), name_key(col("first_name"), col("ts_pincode"), rules)
    )
    account_keys = customers.select("id", explode(match_keys).alias("key")).where(
        "key IS NOT NULL"
    )
    # Linking each account to the minimum id per match key gives the same components as linking all pairs.
    edges = skew_join(
        account_keys,
        account_keys.groupBy("key").agg(F.min("id").alias("first_id")),
        "key",
    ).drop("key")
    components = connected_components(edges).toDF("customer_id", "group_id")

    accounts = customers.selectExpr("id AS customer_id").join(
        components, "customer_id", "left"
    )
    grouped = accounts.withColumn("group_id", coalesce("group_id", "customer_id"))
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        skew_join(grouped, group_sizes, "group_id", "left")
        .select("customer_id", "group_id", "group_size")
        .fillna(1)
    )


def phone_key(phone: Column) -> Column:
    """Strip a phone number's prefix and punctuation; return null if it is too short or a repeated-digit placeholder."""
    digits = right(regexp_replace(phone, "[^0-9]", ""), lit(PHONE_DIGITS))
    return when((length(digits) == PHONE_DIGITS) & ~digits.rlike(r"\A(.)\1*\z"), digits)


def name_key(
    name: Column, postal_code: Column, rules: ShopRules = DEFAULT_RULES
) -> Column:
    """Build a match key from the postal code and the cleaned, lowercased name.

    The key is null if the name is missing, or the postal code is excluded or not six digits.
    """
    is_valid_code = postal_code.rlike(r"\A[0-9]{6}\z") & (
        postal_code != rules.excluded_postal_code
    )
    return when(is_valid_code, concat(postal_code, lit(":"), lower(clean_text(name))))
