"""Graph queries over posts: hashtag co-occurrence clusters and groups of authors linked
through the locations they post from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.functions import normalized_location, normalized_tags
from peakstats.operators.graph import connected_components
from peakstats.sources import read_table


def hashtag_cooccurrence_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of hashtags (case-insensitive) linked when any post uses both; each tag gets
    its cluster's smallest tag as ``component`` and the cluster's number of tags as ``size``.

    A post links its tags as a star around its smallest tag, which connects the same tags
    as linking every pair while adding only one edge per extra tag."""
    posts = read_table(spark, tables_dir, "tweets").select(normalized_tags("hashtags").alias("tags"))
    tagged = posts.filter(F.size("tags") > 0)
    nodes = tagged.select(F.explode("tags").alias("tag")).distinct()
    edges = tagged.select(F.array_min("tags").alias("src"), F.explode("tags").alias("dst"))
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


HASHTAG_COOCCURRENCE_COMPONENTS_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT tweet_id, lower(unnest(hashtags)) AS tag FROM tweets),
tags AS (SELECT DISTINCT tweet_id, tag FROM t WHERE tag IS NOT NULL AND tag <> ''),
e AS (SELECT DISTINCT a.tag AS x, b.tag AS y FROM tags a JOIN tags b ON a.tweet_id = b.tweet_id),
reach(x, y) AS (SELECT x, y FROM e UNION SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x),
comp AS (SELECT x AS tag, min(y) AS component FROM reach GROUP BY x)
SELECT tag, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM comp
"""


def author_location_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of normalized locations linked through authors who posted under several of
    them. Per location: ``group`` = the smallest location of its connected part and
    ``authors`` = distinct authors in that part.

    Authors and locations share one node space with distinct prefixes ('L' for locations,
    'U' for authors); 'L' sorts first, so a part's smallest node is its smallest location."""
    rows = (read_table(spark, tables_dir, "tweets")
            .select(normalized_location("user_location").alias("location"), "user_name")
            .filter(F.col("location").isNotNull() & F.col("user_name").isNotNull()).distinct())
    edges = rows.select(F.concat(F.lit("L"), "location").alias("src"),
                        F.concat(F.lit("U"), "user_name").alias("dst"))
    labels = connected_components(edges)
    authors = (labels.filter(F.col("node").startswith("U")).groupBy("component")
               .agg(F.count(F.lit(1)).alias("authors")))
    locations = labels.filter(F.col("node").startswith("L"))
    return locations.join(authors, "component").select(
        F.expr("substring(node, 2)").alias("location"),
        F.expr("substring(component, 2)").alias("group"), "authors")
