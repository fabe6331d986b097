"""Groups of circuits that are linked by DER reassignments and should therefore be studied together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, size

from gridledger.conform.entities import CIRCUIT_KEY
from gridledger.functions.records import business_key
from gridledger.operators.components import connected_components
from gridledger.operators.lookup import lookup_join
from gridledger.runtime.scratch import materialize


def find_transfer_groups(der_versions: DataFrame, circuits: DataFrame) -> DataFrame:
    """Assign each circuit to a group: its connected component in the graph of DER reassignments.

    ``der_versions`` holds installed and planned versions with their ``der_status``. The group id is the minimum
    circuit id. Each DER's circuits are linked to the minimum among them (a star graph) rather than pairwise.
    """
    der_key = ["der_status", "der_bk"]
    node = business_key(*CIRCUIT_KEY)
    nodes = materialize(circuits.select(*CIRCUIT_KEY, node.alias("node")))
    # A DER has at most one version per load, which bounds the size of collect_set.
    reassigned_der = (
        der_versions.groupBy(*der_key)
        .agg(collect_set(node).alias("named"))
        .filter(size("named") > 1)
    )
    assignments = lookup_join(
        reassigned_der.select(*der_key, explode("named").alias("node")),
        nodes.select("node"),
        ["node"],
        "left_semi",
    )
    edges = assignments.select(
        col("node").alias("a"),
        F.min("node").over(Window.partitionBy(*der_key)).alias("b"),
    )

    members = lookup_join(nodes, connected_components(edges), ["node"])
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("circuit_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "inner").select(
        *CIRCUIT_KEY, "group_id", "group_size"
    )
