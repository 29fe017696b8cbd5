"""Similarity search within the cells of a Jaccard join, using tiles of bounded size.

Each equivalence class has one assignment (a row of ``seats``) per cell. Large cells are split into
parts, and a pair of parts forms a tile. Within a tile, each class is a T-occurrence query against
an inverted index of the others. A pair is compared only in its first shared cell, to avoid double
counting. A tile returns each class's ``links`` count and spanning-forest ``root``, never the pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.llm.batches import map_groups
from waitscope.llm.components import connected_components
from waitscope.llm.divide_skip import InvertedLists
from waitscope.llm.words import shingle_sets
from waitscope.operators.checkpoints import (
    checkpoint_with_metrics,
    checkpoint_as_parquet,
)
from waitscope.operators.joins import broadcast_if_small, salted_lookup

# Pair each part either with all parts, or with itself and its neighbours in a binary tree.
_ALL_PARTS_SQL = "sequence(0, parts - 1)"
_NEIGHBOUR_PARTS_SQL = "filter(array_distinct(array(part, part div 2, 2 * part, 2 * part + 1)), p -> p < parts)"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Documents link if their Jaccard similarity is at least ``min_similarity_pct``."""

    shingle_words: int = 5
    min_similarity_pct: int = 75
    # Target size of each cell part. Both settings bound task memory and never affect results.
    part_documents: int = 128
    part_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity_pct <= 100:
            raise ValueError("min_similarity_pct must be from 1 to 100")


def find_all_links(
    texts: DataFrame, classes: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Search every tile. Summing ``links`` per class gives its total link count."""
    return _searched(texts, _assign_cell_parts(classes, rules), _ALL_PARTS_SQL, rules)


def find_components(
    texts: DataFrame, classes: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Find the components ``find_all_links`` would give, skipping already connected classes.

    A first pass over neighbouring parts connects most of a near-duplicate cluster in linear time.
    Classes left outside a cell's largest component are then compared against the whole cell.
    """
    assignments, metrics = checkpoint_with_metrics(
        _assign_cell_parts(classes, rules), crowded=F.count_if(F.col("parts") > 2)
    )
    components = connected_components(
        _searched(texts, assignments, _NEIGHBOUR_PARTS_SQL, rules).drop("links")
    )
    if not metrics["crowded"]:
        return components
    reassigned = _reassign_parts_by_component(
        assignments.filter("parts > 2"), components, rules
    )
    extra_edges = _searched(texts, reassigned, _ALL_PARTS_SQL, rules).drop("links")
    return connected_components(components.union(extra_edges))


def _required_parts(rules: JaccardJoinConfig) -> Column:
    """Return an aggregate for the fractional number of parts a group of assignments needs."""
    parts_by_shingles = F.least(F.sum("n_shingles") / rules.part_shingles, F.count("*"))
    return F.greatest(F.count("*") / rules.part_documents, parts_by_shingles)


def _assign_cell_parts(classes: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Return one row per class and cell, with its ``part`` index and the cell's ``parts`` count."""
    assignments = classes.selectExpr(
        "doc_id", "version", "copies", "n_shingles", "explode(cells) cell"
    )
    cell_stats = assignments.groupBy("cell").agg(
        F.sum("n_shingles").alias("total"),
        F.ceil(_required_parts(rules)).alias("parts"),
    )
    other_shingles = F.col("total") - F.col("n_shingles")
    return (
        salted_lookup(assignments, cell_stats, ["cell"], "doc_id")
        # A class cannot match if the rest of the cell combined has too few shingles.
        .filter(
            100 * other_shingles >= rules.min_similarity_pct * F.col("n_shingles")
        ).withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    )


def _reassign_parts_by_component(
    seats: DataFrame, components: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Reassign parts in multi-component cells to skip comparisons within the largest component.

    Classes outside it fill the first parts and pair with all parts. It pairs only with those.
    """
    labelled = seats.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).withColumn("component", F.coalesce("component", "doc_id"))
    cell_stats = (
        labelled.groupBy("cell", "component")
        .agg(_required_parts(rules).cast("decimal(30,9)").alias("fill"))
        .groupBy("cell")
        .agg(
            F.expr("max_by(component, struct(fill, component)) AS largest"),
            F.expr("bigint(ceil(max(fill))) AS main_parts"),
            F.expr("bigint(ceil(sum(fill) - max(fill))) AS stray_parts"),
        )
        .filter("stray_parts > 0")
    )
    in_minor_component = F.col("component") != F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    minor_parts = F.col("stray_parts")
    main_parts = F.col("main_parts")
    return salted_lookup(labelled, cell_stats, ["cell"], "doc_id").withColumns(
        {
            "part": F.when(in_minor_component, F.pmod(doc_hash, minor_parts)).otherwise(
                minor_parts + F.pmod(doc_hash, main_parts)
            ),
            "parts": F.when(in_minor_component, minor_parts + main_parts).otherwise(
                minor_parts
            ),
        }
    )


def _searched(
    texts: DataFrame, seats: DataFrame, partners: str, rules: JaccardJoinConfig
) -> DataFrame:
    """Shuffle each class's text and list of earlier cells to its tiles, then search each tile."""
    doc_assignments, metrics = checkpoint_with_metrics(
        seats.groupBy("doc_id", "version", "copies").agg(
            F.sort_array(F.collect_list(F.struct("cell", "part", "parts"))).alias(
                "seats"
            )
        ),
        seats=F.sum(F.size("seats")),
    )
    tiles = (
        texts.join(
            broadcast_if_small(doc_assignments, metrics["seats"] or 0),
            ["doc_id", "version"],
        )
        .dropDuplicates(["doc_id"])
        .selectExpr("*", "posexplode(seats) AS (before, seat)")
        .select("*", "seat.*")
        .withColumn("other_part", F.explode(F.expr(partners)))
        .selectExpr(
            "cell",
            "least(part, other_part) AS low_part",
            "greatest(part, other_part) AS high_part",
            "part <= other_part AS is_indexed",
            "part >= other_part AS is_query",
            "slice(seats.cell, 1, before) AS earlier_cells",
            "seats[0].cell AS first_cell",
            "doc_id",
            "copies",
            "text",
        )
    )
    # Distribute a large cell's tiles round-robin; hash partitioning would skew them across tasks.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_index = F.expr("hash(cell) + high_part * (high_part + 1) div 2 + low_part")
    partitioned = tiles.withColumn(
        "task", F.pmod(tile_index, n_partitions).cast("int")
    ).repartitionById(n_partitions, "task")
    search = partial(_search_tile, rules)
    group_keys = ["task", "cell", "low_part", "high_part"]
    return checkpoint_as_parquet(
        map_groups(
            partitioned, group_keys, search, "doc_id long, links long, root long"
        )
    )


def _search_tile(rules: JaccardJoinConfig, tile: pa.Table) -> dict:
    """Return each linked class's link count and component root (smallest id) within this tile."""
    tile = tile.sort_by([("is_query", "ascending"), ("first_cell", "descending")])
    n_rows = len(tile)
    threshold_pct = rules.min_similarity_pct
    shingles, row_indices = shingle_sets(
        tile["text"].combine_chunks(), rules.shingle_words
    )
    index = InvertedLists(shingles, row_indices, n_rows)
    sizes = np.bincount(row_indices)
    is_indexed = tile["is_indexed"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_cells = tile["earlier_cells"].to_pylist()
    rows_by_cell = _group_rows_by_cell(earlier_cells)

    link_counts = np.zeros(n_rows, np.int64)
    roots = np.arange(n_rows)
    for query in np.flatnonzero(tile["is_query"].to_numpy()).tolist():
        size = int(sizes[query])
        is_candidate = is_indexed & (
            100 * np.minimum(sizes, size) >= threshold_pct * np.maximum(sizes, size)
        )
        is_candidate[query:] = False
        for cell in earlier_cells[query]:
            is_candidate[rows_by_cell[cell]] = False
        if not is_candidate.any():
            continue
        min_overlaps = -(-threshold_pct * (size + sizes) // (100 + threshold_pct))
        matches, overlaps = index.search(
            query, int(min_overlaps[is_candidate].min()), is_candidate
        )
        matches = matches[overlaps >= min_overlaps[matches]]
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        merge_mask = np.zeros(n_rows, bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = query

    doc_ids = tile["doc_id"].to_numpy()
    is_linked = link_counts > 0
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, roots, doc_ids)
    return {
        "doc_id": doc_ids[is_linked],
        "links": link_counts[is_linked],
        "root": min_ids[roots[is_linked]],
    }


def _group_rows_by_cell(cells_by_row: list[list[int]]) -> dict[int, np.ndarray]:
    rows_by_cell: dict[int, list[int]] = {}
    for row, cells in enumerate(cells_by_row):
        for cell in cells:
            rows_by_cell.setdefault(cell, []).append(row)
    return {cell: np.array(rows) for cell, rows in rows_by_cell.items()}
