"""Exact top-k search over sparse vectors with a block-max inverted index.

The indexed rows are split into blocks, and the index stores each term's maximum weight per block.
This gives an upper bound on a block's scores. A query visits blocks in descending order of that
bound and stops once no remaining block can change its result. See Ding and Suel, "Faster top-k
document retrieval using block-max indexes", SIGIR 2011.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from milepost.llm.words import (
    counts_to_bounds,
    segment_ids,
    concat_ranges,
    segment_sums,
)

# Round scores to this many decimals so that ties do not depend on summation order.
DECIMALS = 9

# Query batch sizes. Matrix products benefit from large batches, whereas ranking needs more memory
# per query and benefits little.
QUERIES_AT_ONCE, RANKED_AT_ONCE = 128, 32

# Postings are copied in chunks of this size. Entries past the end of a posting list get weight 0.
CHUNK_SIZE = 32

# Gathering one matrix row for one query costs as much as this many rows in a matrix product.
GATHER_COST = 32

# For matrices with up to this many elements, a full product is faster than gathering any rows.
SMALL_MATRIX_SIZE = 2**17

# A matrix product is faster than postings for terms in more than this fraction of a cluster's rows.
DENSITY_THRESHOLD = 1 / 16

# Rows are grouped into clusters (families) using the most frequent terms in a sample. Clusters are
# merged when the cosine similarity of their centroids exceeds FAMILY_COSINE.
MOST_FAMILIES = 32
ROWS_PER_FAMILY = 256
FAMILY_COSINE = 0.5
FAMILY_SAMPLE = 1024
FAMILY_TERMS = 1024
FAMILY_PASSES = 8


class SparseRows(NamedTuple):
    """CSR matrix: row i spans ``bounds[i]:bounds[i + 1]`` of ``terms`` and positive ``weights``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def between(self, start: int, end: int) -> SparseRows:
        bounds = self.bounds[start : end + 1]
        entries = slice(bounds[0], bounds[-1])
        return SparseRows(
            bounds - bounds[0], self.terms[entries], self.weights[entries]
        )

    def batches(self) -> Iterator[SparseRows]:
        """Yield batches of up to ``QUERIES_AT_ONCE`` rows, or one empty batch if there are none."""
        for start in range(0, max(len(self.bounds) - 1, 1), QUERIES_AT_ONCE):
            yield self.between(start, start + QUERIES_AT_ONCE)

    def take(self, row_ids: np.ndarray) -> SparseRows:
        lengths = self.bounds[row_ids + 1] - self.bounds[row_ids]
        entries = concat_ranges(self.bounds[row_ids], lengths)
        return SparseRows(
            counts_to_bounds(lengths), self.terms[entries], self.weights[entries]
        )

    def only(self, mask: np.ndarray) -> SparseRows:
        """Return the same rows with only the entries selected by ``mask``, in double precision."""
        indices = np.flatnonzero(mask)
        bounds = np.searchsorted(indices, self.bounds)
        return SparseRows(
            bounds, self.terms[indices], self.weights[indices].astype(float)
        )

    def lengths(self, start: int, end: float = np.inf) -> np.ndarray:
        """Return each row's L2 norm over the terms in ``[start, end)``."""
        batches = (
            batch.only((batch.terms >= start) & (batch.terms < end))
            for batch in self.batches()
        )
        return np.sqrt(
            np.concatenate(
                [segment_sums(batch.bounds, batch.weights**2) for batch in batches]
            )
        )


class TermColumnMap:
    """Maps a subset of terms to the columns of a dense matrix."""

    def __init__(self, terms: np.ndarray) -> None:
        self.count = count = len(terms)
        self._by_term = np.full(
            terms.max(initial=0) + 2, count, np.min_scalar_type(count)
        )
        self._by_term[terms] = np.arange(count)

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's column index, or ``count`` for unmapped terms."""
        return self._by_term.take(terms, mode="clip")

    def matrix(self, rows: SparseRows) -> np.ndarray:
        bounds, terms, weights = rows.only(self.of(rows.terms) < self.count)
        matrix = np.zeros((len(bounds) - 1, self.count))
        matrix[segment_ids(bounds), self.of(terms)] = weights
        return matrix


class RowClusters:
    """Clusters rows by the frequent terms they contain, much like grouping texts by language.

    Centroids are fitted with k-means on an evenly spaced sample of rows. Clustering affects only
    search speed, never the results.
    """

    def __init__(self, rows: SparseRows, first_term: int) -> None:
        n_rows = len(rows.bounds) - 1
        sample = rows.take(np.arange(0, n_rows, n_rows // FAMILY_SAMPLE + 1))
        terms, doc_freqs = np.unique(
            sample.terms[sample.terms >= first_term], return_counts=True
        )
        self.columns = TermColumnMap(
            terms[np.argsort(-doc_freqs, kind="stable")[:FAMILY_TERMS]]
        )
        features = self.columns.matrix(sample) > 0
        n_clusters = min(MOST_FAMILIES, n_rows // ROWS_PER_FAMILY + 1)
        assignments = np.eye(n_clusters, len(features))
        for _ in range(FAMILY_PASSES):
            totals = assignments @ features
            self.centres = totals / np.maximum(
                np.linalg.norm(totals, axis=1, keepdims=True), 1
            )
            assignments = np.eye(n_clusters)[
                :, (features @ self.centres.T).argmax(axis=1)
            ]
        self.first_alike = (self.centres @ self.centres.T > FAMILY_COSINE).argmax(
            axis=1
        )

    def of(self, rows: SparseRows) -> np.ndarray:
        similarities = (
            (self.columns.matrix(batch) > 0) @ self.centres.T
            for batch in rows.batches()
        )
        return self.first_alike[
            np.concatenate([scores.argmax(axis=1) for scores in similarities])
        ]


class LightTermIndex:
    """Indexes the light (low-weight) terms, whose ids start at ``first_term``.

    ``order`` must list the rows grouped by cluster. Each cluster has a dense matrix for its
    frequent terms, and all other entries are stored as postings.
    """

    def __init__(
        self,
        rows: SparseRows,
        first_term: int,
        order: np.ndarray,
        cluster_ids: np.ndarray,
        n_positions: int,
    ) -> None:
        def iter_batches(positions: slice) -> Iterator[tuple[int, SparseRows]]:
            for start in range(positions.start, positions.stop, QUERIES_AT_ONCE):
                batch_rows = rows.take(
                    order[start : min(start + QUERIES_AT_ONCE, positions.stop)]
                )
                yield start, batch_rows.only(batch_rows.terms >= first_term)

        cluster_bounds = counts_to_bounds(np.unique_counts(cluster_ids).counts).tolist()
        self.family_places = list(map(slice, cluster_bounds, cluster_bounds[1:]))
        posting_counts = np.zeros(rows.terms.max(initial=0) + 1, np.int64)
        dense_masks = []
        n_dense = 0
        for positions in self.family_places:
            doc_freqs = np.zeros_like(posting_counts)
            for _, batch in iter_batches(positions):
                np.add.at(doc_freqs, batch.terms, 1)
            is_dense = doc_freqs > DENSITY_THRESHOLD * (
                positions.stop - positions.start
            )
            dense_masks.append(is_dense)
            n_dense += doc_freqs[is_dense].sum()
            np.add(posting_counts, doc_freqs, out=posting_counts, where=~is_dense)
        self.columns = TermColumnMap(np.flatnonzero(np.any(dense_masks, axis=0)))
        self.family_columns = [
            self.columns.of(np.flatnonzero(mask)) for mask in dense_masks
        ]

        self.bounds = counts_to_bounds(posting_counts)
        self.places = np.zeros(
            self.bounds[-1] + CHUNK_SIZE, np.min_scalar_type(n_positions)
        )
        self.weights = np.zeros(self.bounds[-1] + CHUNK_SIZE, rows.weights.dtype)
        dense_bounds = np.zeros(len(order) + 1, np.int64)
        columns = np.empty(n_dense, np.min_scalar_type(self.columns.count))
        self.dense = SparseRows(
            dense_bounds, columns, np.empty(n_dense, rows.weights.dtype)
        )
        write_offsets = self.bounds.copy()
        for positions, is_dense in zip(self.family_places, dense_masks):
            for start, batch in iter_batches(positions):
                bounds, terms, weights = batch.only(is_dense[batch.terms])
                dense_bounds[start : start + len(bounds)] = bounds = (
                    bounds + dense_bounds[start]
                )
                span = slice(bounds[0], bounds[-1])
                columns[span], self.dense.weights[span] = (
                    self.columns.of(terms),
                    weights,
                )
                bounds, terms, weights = batch.only(~is_dense[batch.terms])
                for position, span in enumerate(map(slice, bounds, bounds[1:]), start):
                    offsets = write_offsets[terms[span]]
                    self.places[offsets], self.weights[offsets] = (
                        position,
                        weights[span],
                    )
                    write_offsets[terms[span]] = offsets + 1

    @cached_property
    def _matrices(self) -> list[np.ndarray]:
        matrices = []
        for positions, columns in zip(self.family_places, self.family_columns):
            matrix = np.zeros(
                (len(columns), positions.stop - positions.start), self.weights.dtype
            )
            row_map = TermColumnMap(columns.astype(np.intp))
            start = 0
            for bounds, terms, weights in self.dense.between(
                positions.start, positions.stop
            ).batches():
                matrix[row_map.of(terms), start + segment_ids(bounds)] = weights
                start += len(bounds) - 1
            matrices.append(matrix)
        return matrices

    def dense_products(
        self, queries: SparseRows, approx_scores: np.ndarray
    ) -> np.ndarray:
        """Compute the dense terms' contribution to the score of each (query, row) pair.

        Writes the contributions to ``approx_scores`` in the precision of the stored weights.
        Returns the queries' dense weights, to be passed to ``exactly``.
        """
        dense_queries = self.columns.matrix(queries)
        for positions, columns, matrix in zip(
            self.family_places, self.family_columns, self._matrices
        ):
            query_weights = dense_queries.take(columns, axis=1).astype(
                approx_scores.dtype
            )
            _multiply(query_weights, matrix, approx_scores[:, positions])
        approx_scores[:, len(self.dense.bounds) - 1 :] = 0
        return dense_queries

    def add_postings(
        self, queries: SparseRows, sparse_scores: np.ndarray, approx_scores: np.ndarray
    ) -> None:
        """Write the postings' contribution to ``sparse_scores`` and add it to ``approx_scores``."""
        for sparse_row, approx_row, (positions, products) in zip(
            sparse_scores, approx_scores, self._postings(queries)
        ):
            sparse_row.fill(0)
            np.add.at(sparse_row, positions.astype(np.intp), products)
            approx_row += sparse_row.astype(approx_row.dtype)

    def _postings(self, queries: SparseRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row positions and score contributions of each query's postings."""
        bounds, terms, weights = queries.only(queries.terms < len(self.bounds) - 1)
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        n_chunks = -(-sizes // CHUNK_SIZE)
        chunk_starts = np.split(
            concat_ranges(self.bounds[terms], n_chunks, CHUNK_SIZE),
            counts_to_bounds(n_chunks)[bounds[1:]],
        )
        factors = np.column_stack([weights, np.zeros_like(weights)])
        repeats = np.column_stack([sizes, n_chunks * CHUNK_SIZE - sizes])
        position_chunks = _chunk_view(self.places)
        weight_chunks = _chunk_view(self.weights)
        for offsets, (start, end) in zip(chunk_starts, pairwise(bounds.tolist())):
            products = np.repeat(factors[start:end], repeats[start:end].ravel())
            products *= weight_chunks[offsets].view(self.weights.dtype)
            yield position_chunks[offsets].view(self.places.dtype), products

    @property
    def error(self) -> float:
        """Upper bound on the relative rounding error of an approximate score."""
        max_terms = max(map(len, self.family_columns), default=0)
        return (max_terms + 4) * float(np.finfo(self.weights.dtype).eps)

    def exactly(
        self, dense_queries: np.ndarray, query_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return double-precision dense-term scores for the given (query, row position) pairs."""
        bounds, columns, weights = self.dense.take(positions)
        return segment_sums(
            bounds,
            dense_queries[np.repeat(query_ids, np.diff(bounds)), columns] * weights,
        )


def _chunk_view(values: np.ndarray) -> np.ndarray:
    """Return a strided view whose item i holds the bytes of ``values[i : i + CHUNK_SIZE]``."""
    dtype = f"V{CHUNK_SIZE * values.itemsize}"
    return np.ndarray(
        len(values) - CHUNK_SIZE + 1, dtype, values, strides=values.strides
    )


def _multiply(queries: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> None:
    """Write ``queries @ matrix`` to ``out``.

    Queries from another cluster use few of the matrix's terms, so only the rows for those terms
    are gathered when that is cheaper than a full product.
    """
    gather_cost = np.count_nonzero(queries) * GATHER_COST
    if matrix.size <= SMALL_MATRIX_SIZE or gather_cost > (
        len(queries) + GATHER_COST
    ) * len(matrix):
        np.matmul(queries, matrix, out=out)
        return
    for query, out_row in zip(queries, out):
        (indices,) = query.nonzero()
        out_row[:] = np.dot(query[indices], matrix[indices]) if len(indices) else 0


class BlockMaxIndex:
    """Finds the top ``k`` rows by dot product for each query, breaking ties by lowest row id.

    Block maxima are stored for the first ``n_terms`` (heavy) terms. The remaining (light) terms
    are assumed to be numerous and low-weight, so summing their maxima would give too loose a
    bound; their computed scores bound the blocks instead.
    If ``members`` is given, only those row ids are indexed. They must be in ascending order.
    """

    def __init__(
        self,
        rows: SparseRows,
        n_terms: int,
        k: int,
        block_size: int = 64,
        members: np.ndarray | None = None,
    ) -> None:
        self.k, self.block_size = k, block_size
        self.families = RowClusters(rows, n_terms)
        members = np.arange(len(rows.bounds) - 1) if members is None else members
        order = _order_by_top_terms(rows, members, k)
        batches = np.array_split(order, len(order) // QUERIES_AT_ONCE + 1)
        cluster_ids = np.concatenate(
            [self.families.of(rows.take(batch)) for batch in batches]
        )
        order = order[np.argsort(cluster_ids, kind="stable")]
        self.n_blocks = max(1, -(-len(order) // block_size))
        self.rows = np.resize(order, (self.n_blocks, block_size))
        self.light = LightTermIndex(
            rows, n_terms, order, np.sort(cluster_ids), self.rows.size
        )

        rows = rows.only(rows.terms < n_terms)
        lengths = np.diff(rows.bounds)[order]
        entries = concat_ranges(rows.bounds[order], lengths)
        block_ids, offsets = np.divmod(
            segment_ids(counts_to_bounds(lengths)), block_size
        )
        cell_ids = rows.terms[entries].astype(np.int64) * self.n_blocks + block_ids
        cell_order = np.argsort(cell_ids, kind="stable")
        self.places = offsets[cell_order].astype(np.int32)
        self.weights = rows.weights[entries][cell_order]
        sizes = np.bincount(cell_ids, minlength=n_terms * self.n_blocks)
        self.cell_bounds = counts_to_bounds(sizes).astype(np.int32)
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima.reshape(-1), cell_ids, rows.weights[entries])

    def search(self, queries: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row ids and scores for each query, in descending score order.

        If fewer than ``k`` rows share a term with the query, pad with row id -1 and score 0.
        """
        cluster_ids = self.families.of(queries)
        order = np.argsort(cluster_ids, kind="stable")
        query_groups = np.split(order, np.flatnonzero(np.diff(cluster_ids[order])) + 1)
        sparse_buffer = np.empty((min(len(order), RANKED_AT_ONCE), self.rows.size))
        approx_buffer = np.empty(
            (QUERIES_AT_ONCE, self.rows.size), self.light.weights.dtype
        )
        results = []
        for batch in (
            batch for group in query_groups for batch in queries.take(group).batches()
        ):
            approx_scores = approx_buffer[: len(batch.bounds) - 1]
            dense_queries = self.light.dense_products(batch, approx_scores)
            for start in range(0, max(len(approx_scores), 1), RANKED_AT_ONCE):
                end = min(start + RANKED_AT_ONCE, len(approx_scores))
                light_scores = sparse_buffer[: end - start], approx_scores[start:end]
                results.append(
                    self._search(
                        batch.between(start, end),
                        dense_queries[start:end],
                        light_scores,
                    )
                )
        rows, scores = zip(*results)
        inverse_order = np.argsort(order)
        return np.vstack(rows)[inverse_order], np.vstack(scores)[inverse_order]

    def _search(
        self,
        queries: SparseRows,
        dense_queries: np.ndarray,
        light_scores: tuple[np.ndarray, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        self.light.add_postings(queries, *light_scores)
        sparse_scores, approx_scores = (
            buffer.reshape(-1, self.n_blocks, self.block_size)
            for buffer in light_scores
        )
        upper_bounds = np.maximum.reduceat(
            light_scores[1], np.arange(self.n_blocks) * self.block_size, axis=1
        )
        upper_bounds = upper_bounds.astype(float) * (1 + self.light.error)
        tolerance = 2 * (self.light.error * upper_bounds.max(initial=0) + 10**-DECIMALS)
        queries = queries.only(queries.terms < len(self.maxima))
        for upper_bound, (start, end) in zip(
            upper_bounds, pairwise(queries.bounds.tolist())
        ):
            upper_bound += (
                queries.weights[start:end] @ self.maxima[queries.terms[start:end]]
            )
        best_rows = np.full((len(upper_bounds), self.k), -1)
        best_scores = np.zeros(best_rows.shape)
        block_order = np.argsort(-upper_bounds, axis=1)
        # The top k rows are often in k different blocks, so visit k blocks per iteration.
        for start in range(0, self.n_blocks, self.k):
            blocks = block_order[:, start : start + self.k]
            upper_bound = np.take_along_axis(upper_bounds, blocks, axis=1)
            can_improve = (upper_bound > 0) & (
                upper_bound + 10**-DECIMALS >= best_scores[:, -1:]
            )
            if not can_improve.any():
                break
            active_ids, block_ids = visited = (
                np.nonzero(can_improve)[0],
                blocks[can_improve],
            )
            heavy_scores = self._score(queries, *visited)
            block_scores = np.zeros((*blocks.shape, self.block_size))
            block_scores[can_improve] = scores = heavy_scores + approx_scores[visited]
            # Compute exact scores only for candidates that could be in the top k.
            candidate_scores = np.hstack(
                [best_scores, block_scores.reshape(len(block_scores), -1)]
            )
            threshold = np.partition(candidate_scores, -self.k)[:, [-self.k]]
            pair_ids, offsets = np.nonzero(
                (scores >= threshold[active_ids] - tolerance) & (scores > 0)
            )
            query_ids = active_ids[pair_ids]
            block_ids = block_ids[pair_ids]
            partial_scores = (
                heavy_scores[pair_ids, offsets]
                + sparse_scores[query_ids, block_ids, offsets]
            )
            exact_scores = partial_scores + self.light.exactly(
                dense_queries, query_ids, block_ids * self.block_size + offsets
            )
            query_ids = np.append(
                np.repeat(np.arange(len(block_scores)), self.k), query_ids
            )
            rows = np.append(best_rows, self.rows[block_ids, offsets])
            scores = np.append(best_scores, exact_scores.round(DECIMALS))
            top_positions = counts_to_bounds(np.bincount(query_ids))[
                :-1, None
            ] + np.arange(self.k)
            top_k = np.lexsort((rows, -scores, query_ids))[top_positions]
            best_rows = rows[top_k]
            best_scores = scores[top_k]
        return best_rows, best_scores

    def _score(
        self, queries: SparseRows, query_ids: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        """Return the heavy-term scores of the block's rows for each (query, block) pair."""
        lengths = np.diff(queries.bounds)[query_ids]
        entries = concat_ranges(queries.bounds[query_ids], lengths)
        pair_ids = segment_ids(counts_to_bounds(lengths))
        cell_ids = (
            queries.terms[entries].astype(np.int64) * self.n_blocks
            + block_ids[pair_ids]
        )
        sizes = self.cell_bounds[cell_ids + 1] - self.cell_bounds[cell_ids]
        postings = concat_ranges(self.cell_bounds[cell_ids], sizes)
        products = np.repeat(queries.weights[entries], sizes) * self.weights[postings]
        bins = np.repeat(pair_ids, sizes) * self.block_size + self.places[postings]
        scores = np.bincount(bins, products, len(query_ids) * self.block_size)
        return scores.reshape(-1, self.block_size)


class TieredIndex:
    """Two-tier equivalent of ``BlockMaxIndex`` that skips light-term scoring for pruned tiers.

    Vectors whose weight for term 0 is at least ``threshold`` form one tier, and the rest form the
    other. A query searches its own tier first, then the other only if that could change its
    result. The light terms' contribution to a score is bounded by the product of their L2 norms.
    """

    def __init__(
        self, rows: SparseRows, n_terms: int, k: int, threshold: float
    ) -> None:
        self.n_terms = n_terms
        self.k = k
        self.border = threshold
        tier_ids = self._tiers_of(rows)
        light_norms = rows.lengths(n_terms)
        members = [np.flatnonzero(tier_ids == tier_id) for tier_id in range(2)]
        self.tiers = [
            BlockMaxIndex(rows, n_terms, k, members=row_ids) for row_ids in members
        ]
        self.maxima = [tier.maxima.max(axis=1) for tier in self.tiers]
        self.longest = [light_norms[row_ids].max(initial=0) for row_ids in members]

    def search(self, queries: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row ids and scores for each query, in descending score order.

        If fewer than ``k`` rows share a term with the query, pad with row id -1 and score 0.
        """
        tier_ids = self._tiers_of(queries)
        light_norms = queries.lengths(self.n_terms)
        bounds, terms, weights = queries.only(queries.terms < self.n_terms)
        best_rows = np.full((len(tier_ids), self.k), -1)
        best_scores = np.zeros(best_rows.shape)
        for is_own_tier, tier_id in product((True, False), range(2)):
            heavy_bound = segment_sums(bounds, weights * self.maxima[tier_id][terms])
            can_improve = (
                heavy_bound + light_norms * self.longest[tier_id] + 10**-DECIMALS
                >= best_scores[:, -1]
            )
            active_ids = np.flatnonzero(
                can_improve & ((tier_ids == tier_id) == is_own_tier)
            )
            if len(active_ids):
                results = self.tiers[tier_id].search(queries.take(active_ids))
                rows, scores = map(
                    np.hstack,
                    zip((best_rows[active_ids], best_scores[active_ids]), results),
                )
                top_k = np.lexsort((rows, -scores))[:, : self.k]
                best_rows[active_ids] = np.take_along_axis(rows, top_k, axis=1)
                best_scores[active_ids] = np.take_along_axis(scores, top_k, axis=1)
        return best_rows, best_scores

    def _tiers_of(self, vectors: SparseRows) -> np.ndarray:
        return (vectors.lengths(0, 1) < self.border).astype(int)


def _order_by_top_terms(rows: SparseRows, members: np.ndarray, k: int) -> np.ndarray:
    """Sort ``members`` by their highest-weighted terms to keep the block upper bounds tight.

    Only the first ``k`` copies of a row can appear in a result, so further duplicates are dropped.
    """
    sort_keys, digest_counts = {}, Counter()
    for row_id in members.tolist():
        start, end = rows.bounds[row_id : row_id + 2]
        terms = rows.terms[start:end]
        weights = rows.weights[start:end]
        digest = blake2b(terms.tobytes() + weights.tobytes(), digest_size=16).digest()
        digest_counts[digest] += 1
        if digest_counts[digest] <= k:
            sort_keys[row_id] = terms[np.argsort(-weights, kind="stable")[:3]].tolist()
    return np.array(sorted(sort_keys, key=sort_keys.get), np.int64)
