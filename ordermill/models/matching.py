"""Entity resolution: predict whether two accounts belong to the same person from name and contact similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.contacts import standardize_phone
from ordermill.functions.money import coalesce_zero
from ordermill.models.regression import fit_regression
from ordermill.operators.customers import build_golden_records
from ordermill.operators.identity import find_shared_contacts
from ordermill.operators.joins import join_lookup, filter_by_keys
from ordermill.sources.scratch import materialize

PAIR_COLUMNS = ["left_customer_id", "right_customer_id"]


def _build_profiles(customers: DataFrame) -> DataFrame:
    name = F.regexp_replace(F.lower("full_name"), r"[^\p{L}\p{M}\p{N}]+", " ")
    name_tokens = F.array_remove(F.split(name, " "), "")
    profile = F.struct(
        F.array_join(name_tokens, " ").alias("name"),
        F.array_join(F.array_sort(name_tokens), " ").alias("sorted_name"),
        F.regexp_replace(
            F.lower(F.substring_index("email", "@", 1)), r"\P{L}+", ""
        ).alias("mailbox"),
    )
    return build_golden_records(customers).select(
        "customer_id", profile.alias("profile")
    )


def _field_similarity(field: str) -> Column:
    """Return the normalized Levenshtein similarity, from 0 to 1 (identical); null if either value is null or empty."""
    left = F.nullif(F.col(f"left.{field}"), F.lit(""))
    right = F.nullif(F.col(f"right.{field}"), F.lit(""))
    return 1 - F.levenshtein(left, right) / F.greatest(F.length(left), F.length(right))


def _compute_contact_matches(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``same_email`` and ``same_phone`` for pairs that share at least one non-placeholder contact."""
    # Strip leading zeros so that 0049... and +49... match.
    normalized = customers.withColumn("phone", F.ltrim(standardize_phone(), F.lit("0")))
    contacts = materialize(
        find_shared_contacts(normalized).select("contact", "customer_id")
    )
    contact_counts = contacts.groupBy("customer_id").count()
    pairs = pairs.select(PAIR_COLUMNS).distinct()
    for id_col, count_col in zip(
        PAIR_COLUMNS, ("left_size", "right_size"), strict=True
    ):
        pairs = join_lookup(pairs, contact_counts.toDF(id_col, count_col), [id_col])
    # Probe from the account with fewer contacts to avoid join fan-out on accounts with many.
    ordered_ids = F.when(
        F.col("left_size") <= F.col("right_size"), F.array(*PAIR_COLUMNS)
    ).otherwise(F.reverse(F.array(*PAIR_COLUMNS)))
    pairs = materialize(
        pairs.select(
            *PAIR_COLUMNS, ordered_ids[0].alias("asking"), ordered_ids[1].alias("asked")
        )
    )
    probe_contacts = join_lookup(pairs, contacts.toDF("contact", "asking"), ["asking"])
    is_email = F.col("contact").contains("@")
    return (
        probe_contacts.join(
            contacts.toDF("contact", "asked"), ["contact", "asked"], "left_semi"
        )
        .groupBy(PAIR_COLUMNS)
        .agg(
            F.bool_or(is_email).alias("same_email"),
            F.bool_or(~is_email).alias("same_phone"),
        )
    )


def with_match_features(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Add symmetric match features and materialize the result, keeping only pairs where both accounts exist."""
    customer_ids = pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("customer_id"))
    profiles = materialize(_build_profiles(filter_by_keys(customers, customer_ids)))
    enriched = join_lookup(
        pairs, _compute_contact_matches(pairs, customers), PAIR_COLUMNS, "left"
    )
    for id_col, side in zip(PAIR_COLUMNS, ("left", "right"), strict=True):
        enriched = join_lookup(enriched, profiles.toDF(id_col, side), [id_col])
    return materialize(
        enriched.fillna({"same_email": False, "same_phone": False}).select(
            *pairs.columns,
            "same_email",
            "same_phone",
            F.greatest(
                _field_similarity("name"), _field_similarity("sorted_name")
            ).alias("name_likeness"),
            _field_similarity("mailbox").alias("mailbox_likeness"),
        )
    )


def fit_match(training_df: DataFrame) -> Column:
    """Fit on ``same_person`` labels and return the match probability for pairs from :func:`with_match_features`."""
    name_similarity = F.col("name_likeness")
    mailbox_similarity = F.col("mailbox_likeness")
    features = [
        F.col("same_email"),
        F.col("same_phone"),
        coalesce_zero(name_similarity),
        coalesce_zero(name_similarity) > 0.8,
        coalesce_zero(name_similarity) == 1,
        name_similarity.isNull(),
        coalesce_zero(mailbox_similarity),
        mailbox_similarity.isNull(),
    ]
    return fit_regression(training_df, features, F.col("same_person"), "binomial")
