"""Entity resolution for customer records that share bank verification numbers (BVNs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr

from levybook.functions.accounts import is_valid_bvn
from levybook.functions.money import total
from levybook.operators.components import connected_components
from levybook.operators.joins import build_lookup_table
from levybook.sources.bank import Bank
from levybook.storage.scratch import materialize


def group_identities(bank: Bank) -> DataFrame:
    """Assign each customer with a valid BVN to an identity group connected by shared BVNs.

    Customers sharing a BVN are linked only to the one with the lowest ID, which gives the same
    components as linking every pair. That customer's self-loop counts the BVN once for the group.
    """
    customer_bvns = bank.bvns.where(
        is_valid_bvn("bvn") & (col("customer_id") != bank.rules.house_customer)
    ).distinct()
    min_ids = build_lookup_table(
        customer_bvns, ["bvn"], F.min("customer_id").alias("dst")
    )
    edges = materialize(
        customer_bvns.join(min_ids, "bvn").selectExpr("customer_id AS src", "dst")
    )
    customers = edges.groupBy(col("src").alias("node")).agg(
        expr("count_if(src = dst) AS bvns")
    )
    members = customers.join(connected_components(edges), "node", "left").selectExpr(
        "node AS customer_id", "coalesce(component, node) AS group_id", "bvns"
    )
    group_stats = build_lookup_table(
        members,
        ["group_id"],
        count("*").alias("group_size"),
        F.sum("bvns").alias("group_bvns"),
    )
    return members.join(group_stats, "group_id").select(
        "customer_id", *group_stats.columns
    )


def aggregate_levies_by_party(bank: Bank, receipts: DataFrame) -> DataFrame:
    """Aggregate levied receipts by party: an identity group or an ungrouped customer.

    ``from_same_party`` counts receipts sent by another customer in the same party, which the
    self-transfer exemption misses.
    """
    groups = materialize(group_identities(bank).select("customer_id", "group_id"))
    flows = (
        receipts.where(col("receiver_customer") != bank.rules.house_customer)
        .groupBy("receiver_customer", "sender_customer")
        .agg(count("*").alias("n"), total("amount").alias("amount"))
        .join(
            groups.toDF("receiver_customer", "receiver_group"),
            "receiver_customer",
            "left",
        )
        .join(groups.toDF("sender_customer", "sender_group"), "sender_customer", "left")
    )
    is_same_party = (
        "sender_group = receiver_group AND sender_customer != receiver_customer"
    )
    return flows.groupBy(
        coalesce("receiver_group", "receiver_customer").alias("party_id")
    ).agg(
        count_distinct("receiver_customer").alias("levied_customers"),
        F.sum("n").alias("receipts"),
        total("amount").alias("amount_received"),
        (F.sum("n") * bank.rules.levy).alias("levy"),
        expr(f"sum(if({is_same_party}, n, 0)) AS from_same_party"),
    )
