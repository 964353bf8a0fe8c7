"""User keys: email normalisation as account records require, and what it takes to move or erase a user's rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import norm_text, strip_ws
from cinelake.operators.favorites import KEY


def is_email(key: Column) -> Column:
    return key.contains("@") & key.contains(".")


def normalize_emails(raw_emails: DataFrame, col: str = "raw_email") -> DataFrame:
    """Per distinct raw value: trimmed lower-case email, validity and user name."""
    email = F.lower(strip_ws(F.col(col)))
    return raw_emails.select(F.col(col).alias("raw_email")).filter(F.col("raw_email").isNotNull()).distinct().select(
        "raw_email",
        email.alias("email"),
        is_email(email).alias("valid"),
        F.substring_index(email, "@", 1).alias("username"),
    )


def with_account_key(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the email in ``column`` replaced by its account key, and the untouched rows whose email is missing or invalid."""
    valid = F.coalesce(is_email(norm_text(column)), F.lit(False))
    return rows.filter(valid).withColumn(column, norm_text(column)), rows.filter(~valid)


def merge_spellings(favorites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Favorites by account key, with the number of spellings of the email that held each, and those without a valid email.

    Of several titles the last in binary order stays; NULL only where there is no other.
    """
    keyed, aside = with_account_key(favorites.withColumn("_email", F.col("email")), "email")
    merged = keyed.groupBy(*KEY).agg(F.max("Title").alias("Title"), F.countDistinct("_email").alias("spellings"))
    return merged, aside.drop("_email")


def owned_by(rows: DataFrame, owners: list[Column], users: DataFrame) -> DataFrame:
    """``rows`` with ``erased``: whether one of the ``owners`` names one of ``users`` (``user``, distinct and normalised)."""
    marks = []
    for i, owner in enumerate(owners):
        rows = rows.withColumn(f"_owner{i}", norm_text(owner))
        rows = rows.join(users.select(F.col("user").alias(f"_user{i}")), F.col(f"_owner{i}") == F.col(f"_user{i}"), "left")
        marks.append(F.col(f"_user{i}").isNotNull())
    return rows.withColumn("erased", reduce(Column.__or__, marks)).drop(*[f"_{kind}{i}" for kind in ("owner", "user") for i in range(len(owners))])
