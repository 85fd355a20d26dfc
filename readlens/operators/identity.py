"""Identity resolution: readers linked by shared names and emails, exports linked by shared readers.

Both are connected-component problems on bipartite graphs, solved with
:func:`readlens.operators.graphs.connected_components`. Linking through an
email node (rather than pairing every two exports that share an email) keeps
the edge count equal to the number of distinct (export, email) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlens.config import DEFAULT, CleanConfig
from readlens.operators.graphs import connected_components
from readlens.operators.metrics import is_open

SEP = "\u0001"


def linked_exports(clean: DataFrame, exports: DataFrame, cfg: CleanConfig = DEFAULT) -> DataFrame:
    """Cluster exports that share an opener's lower-cased email.

    Export nodes sort before email nodes (prefix ``0`` vs ``1``), so each
    component's smallest node is its smallest export.
    """
    pairs = (
        clean.where(is_open(cfg))
        .select("export_id", F.lower("contact_email").alias("email"))
        .distinct()
    )
    edges = pairs.select(
        F.concat(F.lit("0"), "export_id").alias("src"), F.concat(F.lit("1"), "email").alias("dst")
    )
    nodes = exports.select(F.concat(F.lit("0"), "export_id").alias("node"))
    comp = connected_components(nodes, edges).where(F.col("node").startswith("0"))
    comp = comp.select(
        F.substring("node", 2, 1 << 30).alias("export_id"), F.substring("component", 2, 1 << 30).alias("cluster_id")
    )
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return comp.join(sizes, "cluster_id").select("export_id", "cluster_id", "cluster_size")


def reader_identity_clusters(clean: DataFrame) -> DataFrame:
    """Per export, names and lower-cased emails joined by any cleaned row, as clusters.

    A node is ``export SEP kind value`` with emails (kind ``0``) sorting before
    names (kind ``1``), so a component's smallest node carries its smallest email.
    """
    pairs = clean.select("export_id", "contact_name", F.lower("contact_email").alias("email")).distinct()
    email_node = F.concat("export_id", F.lit(SEP + "0"), "email")
    name_node = F.concat("export_id", F.lit(SEP + "1"), "contact_name")
    edges = pairs.select(email_node.alias("src"), name_node.alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    comp = connected_components(nodes, edges)
    parts = F.split("node", SEP, 2)
    label = F.split("component", SEP, 2)
    members = comp.select(
        parts[0].alias("export_id"),
        F.when(F.substring(parts[1], 1, 1) == "0", F.lit("email")).otherwise(F.lit("name")).alias("kind"),
        F.substring(parts[1], 2, 1 << 30).alias("member"),
        F.substring(label[1], 2, 1 << 30).alias("cluster_id"),
    )
    sizes = members.groupBy("export_id", "cluster_id").agg(
        F.count(F.when(F.col("kind") == "name", 1)).cast("bigint").alias("n_names"),
        F.count(F.when(F.col("kind") == "email", 1)).cast("bigint").alias("n_emails"),
    )
    return members.join(sizes, ["export_id", "cluster_id"]).select(
        "export_id", "kind", "member", "cluster_id", "n_names", "n_emails"
    )
