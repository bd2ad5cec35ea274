"""Groups of rows that follow each other in a sorted partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str], least: int = 2) -> Iterator[pa.Table]:
    """The runs of `least` or more rows with equal integer `keys`, each as one table.

    Only one batch and the group that it begins in are held at a time.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        key = np.stack([table[c].to_numpy() for c in keys], axis=1)
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            if b - a >= least:
                yield table.slice(a, b - a)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and len(rest) >= least:
        yield rest
