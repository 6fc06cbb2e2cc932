"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from tallymart.operators.components import connected_components
from tallymart.operators.joins import lookup_join
from tallymart.session import materialize


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Group customer ids that are transitively connected by shared buyer ids, using all rows of each id.

    Most accounts have one buyer and need no graph traversal. Only accounts with several buyers create edges between
    buyers, so connected components are computed on that much smaller graph and then joined back to the accounts.
    """
    account_buyers = customers.where(col("customer_id").isNotNull()).select(
        "customer_id", col("customer_unique_id").alias("buyer")
    )
    accounts = materialize(
        account_buyers.groupBy("customer_id").agg(
            F.min("buyer").alias("node"), F.max("buyer").alias("last_buyer")
        )
    )
    conflicting = accounts.where(col("node") != col("last_buyer"))
    components = connected_components(
        lookup_join(account_buyers, conflicting, "customer_id", "inner").select(
            "node", "buyer"
        )
    )

    members = lookup_join(accounts, components, "node").select(
        "customer_id", coalesce("component", "node").alias("component")
    )
    non_root_counts = components.groupBy("component").count()
    groups = (
        members.groupBy("component")
        .agg(F.min("customer_id").alias("group_id"), count("*").alias("group_size"))
        .join(non_root_counts, "component", "left")
        .withColumn("buyer_ids", zeroifnull("count") + 1)
    )
    # An account without a buyer id matches no group and becomes a singleton group.
    return lookup_join(members, groups, "component").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        zeroifnull("buyer_ids").alias("buyer_ids"),
    )
