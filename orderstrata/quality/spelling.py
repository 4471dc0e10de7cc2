"""Cluster product names at edit distance one, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    unhex,
)

from orderstrata.operators.components import component_roots
from orderstrata.operators.lookup import join_lookup
from orderstrata.sources.workspace import materialise

_CHUNK_LENGTH = 64


def cluster_product_spellings(silver: DataFrame) -> DataFrame:
    """Map each product to the most frequent name in its connected component of the typo graph."""
    products = (
        silver.filter(col("product") != "")
        .groupBy("product")
        .agg(count("*").alias("order_count"))
        .withColumn("node", monotonically_increasing_id())
    )
    products = materialise(products, "products")
    cluster_members = products.join(
        component_roots(build_typo_edges(products)), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    clusters = cluster_members.groupBy("root").agg(
        min_by("product", struct(-col("order_count"), "product")).alias("main_product"),
        count("*").alias("group_size"),
        F.sum("order_count").alias("group_orders"),
    )
    return join_lookup(cluster_members, clusters, ["root"]).drop("root", "node")


def build_typo_edges(products: DataFrame) -> DataFrame:
    """Build edges connecting the ``node`` ids of all ``product`` names at edit distance one.

    Two names are one edit apart if and only if they match the same pattern with one optional
    wildcard, e.g. LAMP, LUMP and LMP match L?MP. Each name is linked to the minimum node id of each
    of its patterns, which gives the same connected components as linking all pairs. A pattern matches
    at most one name per Unicode character, so its window partition is bounded.
    """
    # Each name explodes into many patterns, so repartition first to distribute the work.
    num_partitions = products.sparkSession.sparkContext.defaultParallelism
    patterns = _wildcard_patterns(products.repartition(num_partitions, "node"))
    min_node = F.min("node").over(Window.partitionBy("pattern"))
    return patterns.select("node", min_node.alias("hub"))


def _wildcard_patterns(products: DataFrame) -> DataFrame:
    """Hash every pattern made by substituting (width 1) or inserting (width 0) one wildcard.

    The text outside the wildcard's chunk is hashed once per chunk rather than once per position,
    which limits the cost of very long names.
    """
    name, start, width, offset = map(col, ("product", "start", "width", "offset"))
    chunk_end = start + _CHUNK_LENGTH - 1 + width
    chunks = (
        products.withColumn("width", explode(lit([0, 1])))
        .withColumn("last_position", length(name) - width)
        .withColumn(
            "start", explode(sequence(lit(0), "last_position", lit(_CHUNK_LENGTH)))
        )
        .select(
            "node",
            "width",
            name.substr(start + 1, chunk_end - start).alias("chunk"),
            md5(_remove_substring(name, start, chunk_end)).alias("surroundings"),
            least(col("last_position") - start, lit(_CHUNK_LENGTH - 1)).alias(
                "last_offset"
            ),
        )
    )
    pattern = concat(
        "surroundings", _remove_substring(col("chunk"), offset, offset + width)
    )
    return chunks.withColumn("offset", explode(sequence(lit(0), "last_offset"))).select(
        "node", unhex(md5(pattern)).alias("pattern")
    )


def _remove_substring(text: Column, start: Column, end: Column) -> Column:
    """Remove the zero-based range ``[start, end)`` from ``text`` and prefix the result with ``start``."""
    return concat(
        start.cast("string"), lit(":"), left(text, start), substr(text, end + 1)
    )
