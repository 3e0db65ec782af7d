"""Threshold retrieval with block-max WAND (Ding and Suel, 2011), vectorized across queries.

Each query has a cursor in the posting list of each of its terms. One step of the algorithm is a few array
operations over the cursors of all queries, so Python interpreter overhead is per step rather than per query.
"""

import numpy as np
import pandas as pd

from tallyloom.llm.batches import get_run_ids, find_run_starts


class BlockMaxIndex:
    """Inverted index of (entry, integer impact) postings per term, with the maximum impact of each list and block."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        vocab, list_ids = np.unique(terms, return_inverse=True)
        self._terms = pd.Index(vocab)
        # Each list ends with a sentinel past the last entry. All lists share one array, sorted by (list, entry).
        self._end = int(entries.max(initial=-1)) + 1
        self._stride = self._end + 1
        keys = np.append(
            list_ids * self._stride + entries,
            np.arange(len(vocab)) * self._stride + self._end,
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros(len(vocab), np.int64))[order]
        self._lists, self._entries = np.divmod(self._keys, self._stride)
        self._firsts = find_run_starts(self._lists)
        self._list_max = np.maximum.reduceat(self._impacts, self._firsts)
        block_starts = find_run_starts(
            self._lists,
            (np.arange(len(keys)) - self._firsts[self._lists]) // block_size,
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 if the term is not indexed."""
        return self._terms.get_indexer(terms)

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) rows where the total impact over a query's distinct lists meets `threshold`."""
        query_ids, list_ids = np.divmod(
            pd.unique(queries * len(self._terms) + list_ids), max(len(self._terms), 1)
        )
        cursors = self._firsts[list_ids]
        results = [np.empty((0, 3), np.int64)]
        while len(cursors):
            query_ids, cursors, pivot = self._with_pivots(query_ids, cursors, threshold)
            starts = find_run_starts(query_ids)
            run_ids = get_run_ids(starts, len(cursors))
            base_key = self._lists[cursors] * self._stride
            up_to_pivot = self._entries[cursors] <= pivot

            # The blocks that would contain the pivot give a tighter upper bound on its score than the list maxima.
            block = np.searchsorted(self._block_last, base_key + pivot)
            is_candidate = (
                np.add.reduceat(self._block_max[block] * up_to_pivot, starts)
                >= threshold
            )[run_ids]
            to_score = up_to_pivot & is_candidate
            cursors[to_score] = np.searchsorted(
                self._keys, (base_key + pivot)[to_score]
            )
            scores = np.add.reduceat(
                self._impacts[cursors] * (to_score & (self._entries[cursors] == pivot)),
                starts,
            )
            results.append(
                np.stack([query_ids[starts], pivot[starts], scores], axis=1)[
                    scores >= threshold
                ]
            )

            # If that bound prunes the pivot, skip ahead until one of the blocks ends or another list can contribute.
            skip_to = np.where(
                up_to_pivot,
                self._block_last[block] - base_key + 1,
                self._entries[cursors],
            )
            target = np.where(
                is_candidate,
                pivot + 1,
                np.minimum.reduceat(skip_to, starts)[run_ids].clip(max=self._end),
            )
            cursors[up_to_pivot] = np.searchsorted(
                self._keys, (base_key + target)[up_to_pivot]
            )
            is_active = self._entries[cursors] < self._end
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return np.concatenate(results)

    def _with_pivots(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Sort the cursors and pair each with its query's pivot, the first entry whose upper bound meets `threshold`.

        Queries without a pivot are finished and are dropped.
        """
        order = np.argsort(query_ids * self._stride + self._entries[cursors])
        query_ids = query_ids[order]
        cursors = cursors[order]
        starts = find_run_starts(query_ids)
        run_ids = get_run_ids(starts, len(cursors))
        max_impacts = self._list_max[self._lists[cursors]]
        upper_bounds = np.cumsum(max_impacts)
        upper_bounds -= (upper_bounds - max_impacts)[starts][run_ids]
        pivot = np.minimum.reduceat(
            np.where(upper_bounds >= threshold, self._entries[cursors], self._end),
            starts,
        )[run_ids]
        has_pivot = pivot < self._end
        return query_ids[has_pivot], cursors[has_pivot], pivot[has_pivot]
