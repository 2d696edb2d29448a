"""Identity resolution: match related accounts that have different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.contacts import standardize_phone
from ordermill.functions.text import strip
from ordermill.operators.components import connected_components
from ordermill.operators.joins import join_lookup, repartition_for_compute
from ordermill.operators.ranking import top_n_per_group
from ordermill.operators.similarity import find_similar_texts
from ordermill.sources.scratch import materialize

MIN_PHONE_DIGITS = 10
# A contact shared by more accounts is a placeholder, such as a store's own phone, and does not identify a customer.
MAX_ACCOUNTS_PER_CONTACT = 20
# Shorter names produce too many false matches at an edit distance of two.
MIN_NAME_LENGTH = 8


def find_shared_contacts(
    customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Return (contact, customer_id, first_holder) for each email or phone that links accounts, including old versions."""
    email, phone = F.col("email"), F.col("phone")
    contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    account_contacts = (
        customers.withColumns(
            {"email": F.lower(strip(email)), "phone": standardize_phone()}
        )
        .select(F.explode(contacts).alias("contact"), "customer_id")
        .dropna()
        .distinct()
    )
    # One account over the limit is enough to detect a placeholder, which avoids sending all its accounts to one task.
    ranked = top_n_per_group(
        account_contacts, ["contact"], [F.col("customer_id")], max_accounts + 1, "place"
    )
    contact_window = Window.partitionBy("contact")
    return (
        ranked.withColumn("holders", F.max("place").over(contact_window))
        .withColumn("first_holder", F.min("customer_id").over(contact_window))
        .filter(F.col("holders").between(2, max_accounts))
        .select("contact", "customer_id", "first_holder")
    )


def with_cluster_id(
    accounts: DataFrame,
    customers: DataFrame,
    max_accounts: int = MAX_ACCOUNTS_PER_CONTACT,
) -> DataFrame:
    """Add ``cluster_id`` to one row per account: the smallest id reachable through shared contacts in ``customers``."""
    components = connected_components(
        find_shared_contacts(customers, max_accounts).select(
            "customer_id", "first_holder"
        )
    )
    clustered = accounts.join(
        components.toDF("customer_id", "cluster_id"), "customer_id", "left"
    )
    return clustered.withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return all pairs of deduplicated customers whose stripped, lowercased names are within edit distance two.

    Each distinct name is matched once, however many accounts share it; the matches are then expanded to accounts.
    """
    accounts = customers.select(
        "customer_id", F.lower(strip("full_name")).alias("text")
    )
    accounts = materialize(
        accounts.filter(
            F.isnotnull("customer_id") & (F.length("text") >= MIN_NAME_LENGTH)
        )
    )
    names = materialize(
        accounts.groupBy("text").agg(
            F.min("customer_id").alias("id"), F.count("*").alias("carriers")
        )
    )
    exact_matches = names.filter(F.col("carriers") > 1).select(
        F.col("id").alias("left"), "id", F.lit(0)
    )
    name_pairs = materialize(find_similar_texts(names).union(exact_matches))

    name_accounts = join_lookup(accounts, names, ["text"]).select("id", "customer_id")
    left_expanded = repartition_for_compute(
        join_lookup(name_accounts.toDF("left", "one"), name_pairs, ["left"]),
        "one",
        "right",
    )
    account_pairs = join_lookup(
        left_expanded, name_accounts.toDF("right", "other"), ["right"]
    )
    return account_pairs.filter(
        (F.col("distance") > 0) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("left_customer_id"),
        F.greatest("one", "other").alias("right_customer_id"),
        "distance",
    )
