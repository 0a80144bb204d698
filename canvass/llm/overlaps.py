"""Shingle sets and their pairwise intersection sizes, computed as a tiled matrix product."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from canvass.llm.arrays import (
    as_bytes,
    hash_ngrams,
    hash_values,
    lengths_to_offsets,
    ranges,
    row_offsets,
    run_starts,
    split_words,
)

# Multiply one panel of columns at a time to bound memory usage.
_DENSE_PANEL_COLUMNS = 2048
_SPARSE_PANEL_PRODUCTS = 1 << 20
# Approximate cost of one sparse multiplication relative to a dense one.
_DENSE_SPEEDUP = 200


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_offsets = row_offsets(words.rows, len(texts))
    # Zero-pad each text so that one with too few words still fills a single shingle.
    word_hashes = np.zeros(len(words.rows) + shingle_size * len(texts), np.uint64)
    positions = np.arange(len(words.rows)) + shingle_size * words.rows
    word_hashes[positions] = hash_values(as_bytes(words.distinct))[words.codes]
    counts = np.maximum(
        np.diff(word_offsets) - shingle_size + 1, np.diff(word_offsets) > 0
    )
    starts = ranges(word_offsets[:-1] + shingle_size * np.arange(len(texts)), counts)
    shingles = hash_ngrams(word_hashes, starts, shingle_size).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_starts(shingles)] = is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_overlaps(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by `left` and `right`.

    Computes the incidence matrix product `L @ R.T`, accumulated over columns. Columns shared by
    many rows are multiplied as dense panels, and the rest entry by entry.
    """
    distinct, columns = np.unique(shingles, return_inverse=True)
    matrices = [
        _to_csc(columns, offsets, rows, len(distinct)) for rows in (left, right)
    ]
    (left_rows, left_offsets), (right_rows, right_offsets) = matrices
    left_counts = np.diff(left_offsets)
    right_counts = np.diff(right_offsets)
    pair_counts = left_counts * right_counts
    num_cells = len(left) * len(right)
    is_dense = pair_counts * _DENSE_SPEEDUP > num_cells
    overlaps = np.zeros((len(left), len(right)), np.int64)

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_PANEL_COLUMNS):
        panel = dense_columns[start : start + _DENSE_PANEL_COLUMNS]
        product = _to_dense_panel(*matrices[0], panel, len(left)).T @ _to_dense_panel(
            *matrices[1], panel, len(right)
        )
        overlaps += product.astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    panel_starts = run_starts(
        np.cumsum(pair_counts[sparse_columns]) // _SPARSE_PANEL_PRODUCTS
    )
    for panel in np.split(sparse_columns, panel_starts)[1:]:
        entry_columns = np.repeat(panel, left_counts[panel])
        left_indices = left_rows[ranges(left_offsets[panel], left_counts[panel])]
        right_indices = right_rows[
            ranges(right_offsets[entry_columns], right_counts[entry_columns])
        ]
        cell_indices = (
            np.repeat(left_indices, right_counts[entry_columns]) * len(right)
            + right_indices
        )
        overlaps += np.bincount(cell_indices, minlength=num_cells).reshape(
            overlaps.shape
        )
    return overlaps


def label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    Intended for small graphs, given as the edge list `(src, dst)`.
    """
    labels = np.arange(node_count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _to_csc(
    columns: np.ndarray, offsets: np.ndarray, set_indices: np.ndarray, column_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the given sets to compressed sparse column form: row indices and column offsets."""
    sizes = np.diff(offsets)[set_indices]
    entry_columns = columns[ranges(offsets[set_indices], sizes)]
    rows = np.repeat(np.arange(len(set_indices)), sizes)
    return rows[np.argsort(entry_columns)], lengths_to_offsets(
        np.bincount(entry_columns, minlength=column_count)
    )


def _to_dense_panel(
    rows: np.ndarray, offsets: np.ndarray, panel: np.ndarray, row_count: int
) -> np.ndarray:
    counts = offsets[panel + 1] - offsets[panel]
    matrix = np.zeros((len(panel), row_count), np.float32)
    matrix[
        np.repeat(np.arange(len(panel)), counts), rows[ranges(offsets[panel], counts)]
    ] = 1
    return matrix
