"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

If ``A`` is the document-by-shingle incidence matrix, ``A`` times its transpose gives all pairwise overlaps.
Bounds derived from set sizes prune that product before it is computed. For a threshold ``t``:

1. Documents with identical shingle sets are collapsed into one row.
2. A row of size ``n`` needs an overlap of ``t * n``, so it is pruned if it shares fewer shingles with other rows.
3. The remaining rows are partitioned into size-bounded blocks, with similar rows usually in the same block.
4. A tile, the product of two blocks, receives only rows that pass two filters. Prefix filter: similar rows share
   one of their ``n - t * n + 1`` rarest shingles (Chaudhuri, Ganti and Kaushik, 2006). Length filter: the smaller
   set is at least ``t`` times the size of the larger.
5. Each tile accumulates its overlaps in one task and keeps the pairs that meet the threshold.

Pruning introduces no false negatives. Shingles are compared by 64-bit fingerprint and whole sets by 128-bit
fingerprint.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.arrays import (
    iter_bounded_slices,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
    stable_argsort,
)
from rentloom.llm.documents import (
    select_document_texts,
    deduplicate_by_id,
    keep_documents_by_id,
    drop_documents_by_id,
)
from rentloom.llm.storage import ScratchWorkspace, store
from rentloom.llm.tasks import (
    Batches,
    hash_to_block,
    pack_by_block,
    pack_by_document,
    flatten_list_array,
    map_batches,
    map_groups,
    sum_by_document,
    iter_text_chunks,
)
from rentloom.llm.words import compute_shingle_sets
from rentloom.operators.components import with_connected_component
from rentloom.operators.joins import null_safe_join

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
BLOCK_ENTRIES = 1 << 20

# Minimum weight of a row when sizing blocks. This bounds the rows per block, and therefore the cells per tile.
_MIN_ROW_WEIGHT = 512
# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_CELLS = 1 << 21


def find_near_duplicate_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.
    ``component_id`` is the smallest id in the component, and ``n_links`` is the number of directly linked documents.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct shingles
    of ``width`` words, or by a single shingle if it is shorter. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. Tiles emit only link counts and spanning trees, never the full pair list.

    Null texts and texts without words have an empty set and no links. Rows with a null id are dropped, and
    duplicate ids are reduced to the row with the lexicographically greatest text. Other columns are ignored, and
    empty input returns no rows.
    """
    ratio = _threshold_to_fraction(threshold)
    with ScratchWorkspace(docs.sparkSession) as workspace:
        members_df, tiles_df = _build_tiles(
            select_document_texts(docs), width, ratio, block_entries, workspace
        )
        schema = "source bigint, target bigint, links bigint"
        edges_df = store(
            map_groups(
                tiles_df,
                ["low", "high"],
                lambda tile: _build_spanning_forest(tile, ratio),
                schema,
            ),
            "trees",
        )

    nodes_df = edges_df.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = store(with_connected_component(nodes_df, edges_df), "components")
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    classes_df = null_safe_join(components_df, min_ids_df, ["component"]).selectExpr(
        "node AS class_id", "smallest", "links"
    )
    return members_df.join(classes_df, "class_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, class_id) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs that underlie ``find_near_duplicate_components``, along with class membership.

    Documents with identical shingle sets form an equivalence class. The first DataFrame has one row per pair of
    linked classes, with ``left_id``, ``right_id`` and ``overlap``, where ``left_id < right_id``. The second maps
    each ``doc_id`` to its ``n_shingles``, ``class_id`` and class size, ``copies``.
    """
    ratio = _threshold_to_fraction(threshold)
    with ScratchWorkspace(docs.sparkSession) as workspace:
        members_df, tiles_df = _build_tiles(
            select_document_texts(docs), width, ratio, block_entries, workspace
        )
        schema = "left_id bigint, right_id bigint, overlap bigint"
        return (
            store(
                map_groups(
                    tiles_df,
                    ["low", "high"],
                    lambda tile: _extract_tile_pairs(tile, ratio),
                    schema,
                ),
                "pairs",
            ),
            members_df,
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, preserving all columns."""
    components_df = find_near_duplicate_components(docs, width, threshold)
    return drop_documents_by_id(
        deduplicate_by_id(docs), components_df.where("doc_id != component_id")
    )


def _threshold_to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _min_required_overlap(size_col: str, ratio: Fraction) -> Column:
    return F.expr(
        f"({size_col} * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )


def _build_tiles(
    texts_df: DataFrame,
    width: int,
    ratio: Fraction,
    block_entries: int,
    workspace: ScratchWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class and each tile's matrix rows. Tiles are keyed by ``low`` and ``high`` block id."""
    members_df = store(_group_identical_sets(texts_df, width, workspace), "classes")
    column_block_count = (
        members_df.agg(F.sum("n_shingles")).first()[0] or 0
    ) // block_entries + 1
    candidates_df = (
        members_df.where("doc_id = class_id AND n_shingles > 0")
        .join(
            _count_unshared_shingles(texts_df, width, column_block_count),
            "doc_id",
            "left",
        )
        .where(
            F.expr("n_shingles - coalesce(unshared, 0)")
            >= _min_required_overlap("n_shingles", ratio)
        )
    )
    incidence_df = workspace.store(
        _build_incidence_matrix(keep_documents_by_id(texts_df, candidates_df), width),
        "incidence",
    )
    matrix_df = _build_matrix_rows(incidence_df, members_df, ratio)
    matrix_df = workspace.store(
        _assign_blocks(workspace.store(matrix_df, "rows"), block_entries), "blocks"
    )
    tiles_df = matrix_df.drop("needed").join(
        _find_candidate_blocks(matrix_df, ratio), "doc_id"
    )
    return members_df, tiles_df.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    ).drop("other")


def _group_identical_sets(
    texts_df: DataFrame, width: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return each document's shingle count, plus the smallest id and count of the documents with the same set."""

    def fingerprint_sets(batches: Batches) -> Batches:
        for chunk, chunk_texts in iter_text_chunks(batches):
            shingles, bounds = compute_shingle_sets(chunk_texts, width)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(bounds),
                    "digest": digests,
                }
            )

    sets_df = workspace.store(
        map_batches(
            texts_df,
            fingerprint_sets,
            "doc_id bigint, n_shingles bigint, digest binary",
        ),
        "sets",
    )
    non_empty_df = sets_df.where("n_shingles > 0")
    classes_df = non_empty_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return null_safe_join(
        sets_df, classes_df.where("n > 1"), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first, doc_id) AS class_id",
        "coalesce(n, 1) AS copies",
    )


def _count_unshared_shingles(
    texts_df: DataFrame, width: int, block_count: int
) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each document.

    The matrix is transposed into column blocks, within which shingles are identified by a 32-bit hash. Collisions
    can only lower the bound. Each chunk emits at most two documents per shingle, so frequent shingles cause no skew.
    """

    def transpose(batches: Batches) -> Batches:
        for chunk, chunk_texts in iter_text_chunks(batches):
            shingles, bounds = compute_shingle_sets(chunk_texts, width)
            blocks = hash_to_block(shingles, block_count)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(bounds))
            order = stable_argsort(blocks << 32 | shingles & 0xFFFFFFFF)
            sorted_shingles = shingles[order]
            emit_mask = np.ones(len(order), np.bool_)
            emit_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            yield pack_by_block(
                blocks[emit_mask],
                columns=shingles[emit_mask].astype(np.int32),
                holders=doc_ids[emit_mask],
            )

    def count_unshared(block: pa.Table) -> pa.Table:
        columns = flatten_list_array(block["columns"]).view(np.uint32)
        order = stable_argsort(columns)
        bounds = find_run_boundaries(columns[order])
        is_unique = np.zeros(len(columns), np.bool_)
        is_unique[order[bounds[:-1][np.diff(bounds) == 1]]] = True
        doc_ids = flatten_list_array(block["holders"])[is_unique]
        bounds = find_run_boundaries(doc_ids)
        return pa.table(
            pack_by_document(
                doc_ids[bounds[:-1]],
                block_count,
                unshared=np.diff(bounds).astype(np.int32),
            )
        )

    transposed_df = map_batches(
        texts_df, transpose, "block bigint, columns array<int>, holders array<bigint>"
    )
    schema = "block bigint, doc_ids array<bigint>, unshared array<int>"
    counts_df = map_groups(transposed_df, ["block"], count_unshared, schema)
    return sum_by_document(counts_df, "unshared")


def _build_incidence_matrix(texts_df: DataFrame, width: int) -> DataFrame:
    def explode_shingles(batches: Batches) -> Batches:
        for chunk, chunk_texts in iter_text_chunks(batches):
            shingles, bounds = compute_shingle_sets(chunk_texts, width)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(
                        counts_to_segment_ids(np.diff(bounds))
                    ),
                    "shingle": shingles,
                }
            )

    return map_batches(texts_df, explode_shingles, "doc_id bigint, shingle bigint")


def _build_matrix_rows(
    incidence_df: DataFrame, members_df: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the rows that can still meet the threshold, with their shared ``shingles`` sorted rarest first.

    The omitted unshared shingles would sort first, so a row's prefix is all but its last ``needed - 1`` shingles.
    """
    frequencies_df = (
        incidence_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    shared_df = (
        null_safe_join(incidence_df, frequencies_df, ["shingle"])
        .groupBy("doc_id")
        .agg(sorted_shingles.alias("shingles"))
    )
    matrix_df = shared_df.join(members_df.drop("class_id"), "doc_id").withColumn(
        "needed", _min_required_overlap("n_shingles", ratio)
    )
    return matrix_df.where("size(shingles) >= needed")


def _assign_blocks(matrix_df: DataFrame, block_entries: int) -> DataFrame:
    """Add a ``block`` column, grouping rows by the min hash of their most frequent shingles and salting large groups."""
    anchored_df = matrix_df.withColumn(
        "anchor", F.expr("array_min(slice(shingles, -needed, needed))")
    )
    group_weight = F.sum(F.greatest(F.size("shingles"), F.lit(_MIN_ROW_WEIGHT)))
    split_counts_df = anchored_df.groupBy("anchor").agg(
        F.ceil(group_weight / block_entries).alias("parts")
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    return (
        null_safe_join(anchored_df, split_counts_df, ["anchor"])
        .withColumn("block", block_id)
        .drop("anchor", "parts")
    )


def _find_candidate_blocks(matrix_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each ``doc_id`` with every block (``other``) that may contain a match, which can include its own.

    A block qualifies if another row in it shares a prefix shingle and the sizes pass the length filter. The join
    is between blocks rather than rows, so a shingle in many prefixes does not generate all of its document pairs.
    """
    prefixes_df = matrix_df.selectExpr(
        "doc_id",
        "block",
        "n_shingles",
        "needed",
        "explode(slice(shingles, 1, size(shingles) - needed + 1)) AS shingle",
    )
    postings_df = prefixes_df.groupBy("shingle", "block").agg(
        F.collect_list("doc_id").alias("doc_ids"),
        F.min("needed").alias("needed"),
        F.max("n_shingles").alias("largest"),
    )
    other_postings_df = postings_df.selectExpr(
        "shingle",
        "block AS other",
        "needed AS other_needed",
        "largest AS other_largest",
    )
    block_pairs_df = postings_df.join(other_postings_df, "shingle").where(
        "largest >= other_needed AND other_largest >= needed AND (block != other OR size(doc_ids) > 1)"
    )
    return (
        block_pairs_df.select("doc_ids", "other")
        .distinct()
        .selectExpr("explode(doc_ids) AS doc_id", "other")
        .distinct()
    )


def _compute_tile_overlaps(
    tile: pa.Table, ratio: Fraction
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return the tile's left and right rows and their overlap matrix, with pairs below the threshold set to 0."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    columns, vocabulary = pd.factorize(
        np.concatenate(
            [
                flatten_list_array(left["shingles"]),
                flatten_list_array(right["shingles"]),
            ]
        )
    )
    left_rows, right_rows = (
        counts_to_segment_ids(pc.list_value_length(side["shingles"]).to_numpy())
        for side in (left, right)
    )
    overlaps = _multiply_transposed(
        _SparseColumnMatrix(
            left_rows, columns[: len(left_rows)], len(left), len(vocabulary)
        ),
        _SparseColumnMatrix(
            right_rows, columns[len(left_rows) :], len(right), len(vocabulary)
        ),
    )
    size_sums = np.add.outer(
        left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
    )
    overlaps[
        overlaps * (ratio.numerator + ratio.denominator) < size_sums * ratio.numerator
    ] = 0
    return left, right, overlaps


class _SparseColumnMatrix:
    """Binary matrix in compressed sparse column (CSC) format."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, row_count: int, column_count: int
    ):
        self.row_count = row_count
        self.sizes = np.bincount(columns, minlength=column_count)
        self._rows, self._starts = rows[stable_argsort(columns)], counts_to_offsets(
            self.sizes
        )

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.sizes[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((len(columns), self.row_count), np.float32)
        panel[counts_to_segment_ids(self.sizes[columns]), self.rows_of(columns)] = 1
        return panel


def _multiply_transposed(
    left: _SparseColumnMatrix, right: _SparseColumnMatrix
) -> np.ndarray:
    """Compute ``left @ right.T``, accumulating over size-bounded column panels."""
    overlaps = np.zeros((left.row_count, right.row_count), np.int64)
    cell_counts = left.sizes * right.sizes
    is_dense = cell_counts > _DENSITY_THRESHOLD * overlaps.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense & (cell_counts > 0))
    for panel in iter_bounded_slices(
        np.full(len(dense_columns), sum(overlaps.shape)), _PANEL_CELLS
    ):
        overlaps += (
            left.dense(dense_columns[panel]).T @ right.dense(dense_columns[panel])
        ).astype(np.int64)
    for panel in iter_bounded_slices(cell_counts[sparse_columns], _PANEL_CELLS):
        columns = np.repeat(sparse_columns[panel], left.sizes[sparse_columns[panel]])
        cells = np.repeat(
            left.rows_of(sparse_columns[panel]), right.sizes[columns]
        ) * right.row_count + right.rows_of(columns)
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps


def _extract_tile_pairs(tile: pa.Table, ratio: Fraction) -> pa.Table:
    left, right, overlaps = _compute_tile_overlaps(tile, ratio)
    left_rows, right_rows = np.nonzero(
        np.triu(overlaps, 1) if tile["low"][0] == tile["high"][0] else overlaps
    )
    ids = np.sort(
        [left["doc_id"].to_numpy()[left_rows], right["doc_id"].to_numpy()[right_rows]],
        axis=0,
    )
    return pa.table(
        {
            "left_id": ids[0],
            "right_id": ids[1],
            "overlap": overlaps[left_rows, right_rows],
        }
    )


def _build_spanning_forest(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Return an edge from each linked row to its component's root within the tile, with its linked document count."""
    left, right, overlaps = _compute_tile_overlaps(tile, ratio)
    left_ids = left["doc_id"].to_numpy()
    right_ids = right["doc_id"].to_numpy()
    adjacency = overlaps > 0
    on_diagonal = tile["low"][0] == tile["high"][0]
    if on_diagonal:
        np.fill_diagonal(adjacency, True)

    left_roots = np.full(len(left), -1)
    right_roots = np.full(len(right), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if left_roots[root] < 0 else []
        while len(frontier):
            left_roots[frontier] = root
            unvisited_neighbors = adjacency[frontier].any(axis=0) & (right_roots < 0)
            right_roots[unvisited_neighbors] = root
            frontier = np.flatnonzero(
                adjacency[:, unvisited_neighbors].any(axis=1) & (left_roots < 0)
            )

    ids = left_ids
    roots = left_roots
    link_counts = adjacency @ right["copies"].to_numpy()
    if on_diagonal:
        link_counts -= left["copies"].to_numpy()
    else:
        ids = np.append(ids, right_ids)
        roots = np.append(roots, right_roots)
        link_counts = np.append(link_counts, left["copies"].to_numpy() @ adjacency)
    return pa.table(
        {"source": ids, "target": left_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)
