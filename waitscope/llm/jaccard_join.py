"""Exact Jaccard self-join of documents on word shingles, with connected components of the matches.

1. Assign documents to cells so that every similar pair shares a cell (``jaccard_cells``).
2. Collapse any number of documents with identical shingle sets into one equivalence class.
3. Within each cell, run a DivideSkip T-occurrence query for every class (``jaccard_tiles``).
4. Merge the per-cell spanning forests into connected components.

Nothing is sampled or capped. Shingles are identified by 64-bit fingerprints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.llm.batches import sanitise_text
from waitscope.llm.components import connected_components
from waitscope.llm.jaccard_cells import assign_cells
from waitscope.llm.jaccard_tiles import (
    JaccardJoinConfig,
    find_all_links,
    find_components,
)
from waitscope.operators.checkpoints import (
    checkpoint_with_metrics,
    checkpoint_as_parquet,
)
from waitscope.operators.joins import broadcast_if_small, salted_lookup


def jaccard_join(
    documents: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` (similar documents) per ``doc_id``.

    Each document is a set of word shingles, with ASCII letters lowercased. A text shorter than the
    shingle size is a single shingle. A null or blank text has an empty set and no links. The
    component id is the smallest id in the connected component, including the document's own.

    Counting links takes time proportional to their number. If ``count_links`` is false, ``n_links``
    is null and the cost of a large near-duplicate cluster is roughly linear in its size.

    Rows with a null id are dropped. Rows sharing an id are treated as one document and counted in
    ``n_rows``; if their texts differ, the text with the largest hash is used.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        sanitise_text().alias("text"),
    )
    assignments = assign_cells(texts, config.shingle_words, config.min_similarity_pct)
    unique_docs = checkpoint_as_parquet(
        assignments.groupBy("doc_id")
        .agg(
            F.max(F.struct(*assignments.columns[1:])).alias("one"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "one.*", "n_rows")
    )
    candidates = unique_docs.filter(F.size("cells") > 0)
    classes = checkpoint_as_parquet(
        candidates.groupBy("set_digest")
        .agg(
            F.min(F.struct("doc_id", "version", "n_shingles", "cells")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("set_digest", "first.*", "copies")
    )
    link_stats = _class_link_stats(texts, classes, config, count_links)
    clustered = salted_lookup(candidates, link_stats, ["set_digest"], "doc_id")
    singletons = unique_docs.filter(F.size("cells") == 0).withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0 if count_links else None)}
    )
    columns = "doc_id", "n_shingles", "component_id", "n_links", "n_rows"
    return clustered.unionByName(singletons).select(*columns)


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, unchanged.

    Null and blank texts never match and are kept, as are rows with a null id. At most one row is
    kept per non-null id.
    """
    duplicate_ids, metrics = checkpoint_with_metrics(
        jaccard_join(documents, config, count_links=False)
        .filter("doc_id > component_id OR n_rows > 1")
        .selectExpr("doc_id", "doc_id = component_id AS one_stays"),
        ids=F.count("*"),
        repeated=F.count_if("one_stays"),
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, metrics["ids"])
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti").select("row")
    if metrics["repeated"]:
        rows_by_id = rows.join(
            duplicate_ids.filter("one_stays"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            rows_by_id.agg(F.max_by("row", "version").alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _class_link_stats(
    texts: DataFrame, classes: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` shared by the documents of each ``set_digest``."""
    if count_links:
        tile_links = find_all_links(texts, classes, config)
        components = connected_components(tile_links.drop("links"))
        link_counts = tile_links.groupBy("doc_id").agg(F.sum("links").alias("links"))
        classes = classes.join(link_counts, "doc_id", "left")
        n_links_sql = "zeroifnull(links) + copies - 1"
    else:
        components = find_components(texts, classes, config)
        n_links_sql = "bigint(NULL)"
    return classes.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).selectExpr(
        "set_digest",
        "coalesce(component, doc_id) AS component_id",
        f"{n_links_sql} AS n_links",
    )
