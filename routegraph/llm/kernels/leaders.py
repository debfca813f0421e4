"""Track the running top-k matches for many queries within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SORT_KEYS = [("query", "ascending"), ("score", "descending"), ("id", "ascending")]


class TopKAccumulator:
    """Keeps the top ``k`` rows by ``score`` for each ``query``. Ties are broken by ascending ``id``, nulls last.

    ``floors`` holds each query's score threshold, below which a row cannot enter the top ``k``.
    """

    def __init__(self, schema: pa.Schema, thresholds: np.ndarray, k: int) -> None:
        self.floors, self._k = thresholds.copy(), k
        self._tables = [schema.empty_table()]
        self._n_waiting = 0

    def admit(self, **columns: np.ndarray | pa.Array) -> None:
        """Buffer candidate rows. To amortise sorting, they are merged only once they outnumber the retained rows."""
        if n_rows := len(columns["query"]):
            self._tables.append(pa.table(columns, self._tables[0].schema))
            self._n_waiting += n_rows
        if self._n_waiting > len(self._tables[0]):
            self.rows()

    def rows(self) -> pa.Table:
        """Merge buffered candidates, update the thresholds and return the current top ``k`` rows per query."""
        ranked = pa.concat_tables(self._tables).combine_chunks().sort_by(_SORT_KEYS)
        queries = ranked["query"].to_numpy()
        ranks = np.arange(1, len(queries) + 1) - np.searchsorted(queries, queries)
        self.floors[queries[ranks == self._k]] = ranked["score"].to_numpy()[
            ranks == self._k
        ]
        self._tables, self._n_waiting = [ranked.filter(ranks <= self._k)], 0
        return self._tables[0]
