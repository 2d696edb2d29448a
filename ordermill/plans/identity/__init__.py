"""Identity resolution jobs that find accounts belonging to the same person."""

from ordermill.plans.identity.accounts import (
    clv_by_identity,
    customer_identity_clusters,
    similar_customer_names,
)
from ordermill.plans.identity.reviews import match_duplicate_customers

__all__ = [
    "customer_identity_clusters",
    "clv_by_identity",
    "similar_customer_names",
    "match_duplicate_customers",
]
