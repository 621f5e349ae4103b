"""Cluster records, author names and requests using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, inline, size, sort_array, when

from shelfmark.functions.fields import extract_identifiers
from shelfmark.functions.similarity import name_tokens, meets_threshold, title_score
from shelfmark.operators.cleaning import distinct_author_keys
from shelfmark.operators.linkage import add_request_keys
from shelfmark.operators.name_join import (
    common_name_tokens,
    index_names,
    subset_name_join,
)
from shelfmark.operators.text_join import title_join
from shelfmark.plans.checkpoints import checkpoint, stage
from shelfmark.plans.components import label_clusters
from shelfmark.plans.joins import skew_join
from shelfmark.rules import DEFAULT_RULES


def cluster_records(catalog: DataFrame) -> DataFrame:
    """Cluster catalog records (``bib_key``) that share an OCLC number, ISBN or ISSN."""
    records = catalog.where("bib_key IS NOT NULL")
    exploded_ids = inline(extract_identifiers(["oclc_num", "isbn", "issn"]))
    identifiers = checkpoint(records.select("bib_key", exploded_ids).distinct())
    # Link each record only to the first record with the same identifier, to avoid all-pairs edges.
    shared_ids = (
        identifiers.groupBy("kind", "id_value")
        .agg(expr("min(bib_key) AS first_key"), expr("count(*) AS n_records"))
        .where("n_records > 1")
    )
    edges = skew_join(identifiers, shared_ids, ["kind", "id_value"]).where(
        "bib_key != first_key"
    )
    members = (
        records.select("bib_key").distinct().selectExpr("bib_key", "bib_key AS node")
    )
    return label_clusters(
        members, edges.select("bib_key", "first_key"), "cluster_key", "n_records"
    )


def cluster_author_names(catalog: DataFrame) -> DataFrame:
    """Cluster author keys by token-set containment. Single-token keys, such as surnames, remain singletons."""
    tokens = sort_array(name_tokens("author_key"))
    # Keys with equal token sets share one node, so they are never compared with each other.
    members = checkpoint(
        distinct_author_keys(catalog).withColumn(
            "node", when(size(tokens) > 1, array_join(tokens, " "))
        )
    )
    nodes = stage(members.where("node IS NOT NULL").select("node").distinct())
    other_nodes = nodes.frame.toDF("other")
    common_tokens = common_name_tokens(nodes, "node")
    edges = subset_name_join(
        index_names(nodes, "node"), other_nodes, "other", common_tokens
    )
    return label_clusters(members, edges.where("node < other"), "cluster_key", "n_keys")


def cluster_requests(
    requests: DataFrame, threshold: float = DEFAULT_RULES.min_title_sim
) -> DataFrame:
    """Cluster requests that share an author name and have matching titles.

    Requests without an author are clustered only on exact title key.
    """
    # Use '' as the placeholder for "no author". Actual empty name keys never match, so they are dropped.
    explode_names_expr = "explode(if(size(name_keys) = 0, array(''), array_remove(name_keys, ''))) AS name_key"
    work_cols = ["name_key", "wanted_title"]
    keyed_requests = checkpoint(
        add_request_keys(requests)
        .where("wanted_title != ''")
        .selectExpr("request_id", "wanted_title", explode_names_expr)
    )
    works = stage(
        keyed_requests.groupBy(*work_cols).agg(
            expr("min(request_id) AS node"), expr("count(*) AS n_requests")
        )
    )
    exact_edges = (
        skew_join(keyed_requests, works, work_cols)
        .where("request_id != node")
        .select("request_id", "node")
    )
    edges = exact_edges.union(
        _build_similar_title_edges(works.frame.where("name_key != ''"), threshold)
    )
    return label_clusters(
        requests.selectExpr("request_id", "request_id AS node"),
        edges,
        "cluster_id",
        "n_requests",
    )


def _build_similar_title_edges(works: DataFrame, threshold: float) -> DataFrame:
    """Build enough edges to connect the matching titles within each name key.

    The many misspellings of a popular title nearly all match one another. Linking them to the
    name's most requested title (the hub) first avoids comparing them pairwise.
    """
    hubs = works.groupBy("name_key").agg(
        expr("max(struct(n_requests, wanted_title, node)) AS hub")
    )
    matches_hub = meets_threshold(
        title_score("wanted_title", "hub.wanted_title", floor=threshold), threshold
    )
    works_with_hub = stage(
        skew_join(works, hubs, "name_key").select(
            "name_key",
            "wanted_title",
            "node",
            when(matches_hub, col("hub.node")).alias("hub"),
        )
    )
    unlinked = works_with_hub.where("hub IS NULL").select(
        "name_key", "wanted_title AS loose_title", "node AS loose_node"
    )
    title_matches = title_join(
        unlinked,
        works_with_hub.frame,
        ("loose_title", "wanted_title"),
        threshold,
        ["name_key"],
    )
    return (
        works_with_hub.frame.select("node", "hub")
        .union(title_matches.select("node", "loose_node"))
        .where("node != hub")
    )
