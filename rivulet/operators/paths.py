"""Ordered paths that many lists share, other values in between allowed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Path extensions a task counts at once, 8 bytes each.
BLOCK_EXTENSIONS = 8_000_000
#: List places looked at together inside a task.
_SLICE = 1_000_000


def frequent_paths(lists: DataFrame, needed: int) -> list[tuple[list[int], int]]:
    """(path, lists containing it) for all paths of two or more values that ``needed`` lists contain.

    ``lists`` has one array<bigint> column and is read once per path length; nulls are passed over.
    A path is only extended once it is frequent itself.  Every task counts the extensions of all frequent
    paths in its lists and hands on sums, so no list is copied or moved.
    """
    name = lists.columns[0]
    values = (lists.select(F.explode(F.array_distinct(name)).alias("value")).where("value IS NOT NULL")
              .groupBy("value").count().where(F.col("count") >= needed).select("value"))
    alphabet = np.array(sorted(r[0] for r in values.collect()), dtype=np.int64)
    levels, paths, found = [np.arange(len(alphabet))], [[v] for v in alphabet.tolist()], []
    while paths:
        block = max(1, BLOCK_EXTENSIONS // len(alphabet))
        counted = []
        for first in range(0, len(paths), block):
            count = _count_extensions(alphabet, levels, first, min(first + block, len(paths)))
            sums = lists.mapInArrow(count, "extension long, n long").groupBy("extension").agg(F.sum("n").alias("n"))
            counted += [(r["extension"], r["n"]) for r in sums.where(F.col("n") >= needed).collect()]
        counted.sort()
        levels.append(np.array([extension for extension, _ in counted], dtype=np.int64))
        paths = [paths[e // len(alphabet)] + [int(alphabet[e % len(alphabet)])] for e, _ in counted]
        found += zip(paths, (n for _, n in counted))
    return found


def _count_extensions(alphabet: np.ndarray, levels: list[np.ndarray], first: int, last: int):
    """Count in how many lists the paths number ``first`` to ``last`` of the last level go on with each value.

    Extensions are numbered path * values + value; each level holds those that were frequent, in order,
    and a path's number is its place there.
    """
    width = len(alphabet)

    def run(batches):
        totals = np.zeros((last - first) * width, dtype=np.int64)
        for batch in batches:
            codes, starts, ends = coded(batch.column(0))
            before = places_before(codes, starts, ends)
            walk(np.zeros(len(starts), dtype=np.int64), starts - 1, ends, 0, codes, before, totals)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"extension": seen + first * width, "n": totals[seen]})

    def walk(path, at, ends, depth, codes, before, totals):
        """Extend paths that end at places ``at``, each at its earliest, up to the lists' ends."""
        sizes = ends - at - 1
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE)) + 1
        for rows in np.split(np.arange(len(path)), cuts):
            size = sizes[rows]
            row = np.repeat(rows, size)
            place = np.arange(len(row)) + np.repeat(at[rows] + 1 - (np.cumsum(size) - size), size)
            new = before[place] <= at[row]  # the value's first place after the path
            row, place = row[new], place[new]
            extension = path[row] * width + codes[place]
            if depth == len(levels):
                totals += np.bincount(extension - first * width, minlength=len(totals))
                continue
            known = levels[depth]
            number = np.minimum(np.searchsorted(known, extension), len(known) - 1)
            kept = known[number] == extension
            if depth == len(levels) - 1:
                kept &= (number >= first) & (number < last)
            walk(number[kept], place[kept], ends[row[kept]], depth + 1, codes, before, totals)

    def coded(lists):
        """The lists' values as places in ``alphabet``, others left out, and where each list starts and ends."""
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = lists.flatten()
        values = flat.fill_null(0).to_numpy(zero_copy_only=False)
        code = np.minimum(np.searchsorted(alphabet, values), len(alphabet) - 1)
        kept = (alphabet[code] == values) & flat.is_valid().to_numpy(zero_copy_only=False)
        upto = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
        return code[kept], upto[:-1], upto[1:]

    def places_before(codes, starts, ends):
        """For every place, the last earlier place of the same value in the same list, or -1."""
        owner = np.repeat(np.arange(len(starts)), ends - starts)
        order = np.lexsort((codes, owner))  # stable: places ascend within a value
        same = (owner[order][1:] == owner[order][:-1]) & (codes[order][1:] == codes[order][:-1])
        before = np.full(len(codes), -1)
        before[order[1:][same]] = order[:-1][same]
        return before

    return run
