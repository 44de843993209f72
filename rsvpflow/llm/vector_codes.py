"""Compress vectors to short codes: each part of a vector is replaced by its nearest codebook entry.

All arithmetic is on integers.  Distances are summed in the Walsh-Hadamard domain, where they
are those of the parts times the padded part length: the coefficients with few sign changes come
first and hold most of a typical difference, so most entries drop out after one or two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.texts import map_slices, slices

#: What a component is multiplied by before it is rounded down.
SCALE = 256
#: Bits that a distance, times the padded part length, may take.
DISTANCE_BITS = 62


def padded_length(length: int) -> int:
    """The next power of two."""
    return 1 << max(0, length - 1).bit_length()


def transform(parts: np.ndarray) -> np.ndarray:
    """The integer Walsh-Hadamard transform of zero-padded rows, coefficients by rising number of sign changes."""
    n = padded_length(parts.shape[1])
    out = np.zeros((len(parts), n), np.int64)
    out[:, :parts.shape[1]] = parts
    waves = np.eye(n, dtype=np.int64)
    for rows in (out, waves):
        step = 1
        while step < n:
            pairs = rows.reshape(len(rows), n // (2 * step), 2, step)
            low, high = pairs[:, :, 0].copy(), pairs[:, :, 1].copy()
            pairs[:, :, 0], pairs[:, :, 1] = low + high, low - high
            step *= 2
    return out[:, np.argsort((np.diff(waves, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry (of equal ones the first) and its squared distance."""
    x, y = transform(parts), transform(entries)
    rows = np.arange(len(x))
    so_far = (x[:, :1] - y[:, 0]) ** 2
    limit = ((x - y[so_far.argmin(axis=1)]) ** 2).sum(axis=1)  # the distance of one entry: no farther one can win
    row, entry = np.nonzero(so_far <= limit[:, None])
    so_far = so_far[row, entry]
    for k in range(1, x.shape[1]):
        so_far += (x[row, k] - y[entry, k]) ** 2
        near = so_far <= limit[row]
        row, entry, so_far = row[near], entry[near], so_far[near]
    least = np.minimum.reduceat(so_far, np.searchsorted(row, rows)) if len(x) else so_far
    best = so_far == least[row]
    row, entry = row[best], entry[best]
    return entry[np.searchsorted(row, rows)], least // x.shape[1]


def usable(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & ~bad)


def whole_numbers(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors as integers, cut into parts (row, part, position); shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    most = (1 << DISTANCE_BITS // 2 - 1) // padded_length(width // parts)
    return np.clip(np.floor(out * SCALE), -most, most).astype(np.int64).reshape(len(out), parts, width // parts)


def learn_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> np.ndarray:
    """One codebook per part position: an array (part, entry, position).

    They start as the parts of the vectors with the smallest ids.  In every round, each part of all
    vectors goes to its nearest entry, and each entry moves to the mean of its parts, rounded down;
    an entry without parts stays.  Without usable vectors there are no entries.
    """
    kept = usable(rows, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    width = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-width // parts)) * parts
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = pa.array([r["vector"] for r in first], pa.list_(pa.float64()))
    books = np.ascontiguousarray(whole_numbers(start, width, parts).transpose(1, 0, 2))
    shape = (parts, books.shape[1], books.shape[2] + 1)  # the last position counts parts

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in slices(batches):
            numbers = whole_numbers(batch.column(0), width, parts)
            for part, book in enumerate(books):
                found, _ = nearest(numbers[:, part], book)
                at = found[:, None] * shape[2] + np.arange(shape[2])
                ones = np.ones((len(found), 1), np.int64)
                np.add.at(sums[part].reshape(-1), at.ravel(), np.hstack([numbers[:, part], ones]).ravel())
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"place": used, "total": sums.reshape(-1)[used]})

    for _ in range(rounds if first else 0):
        sums = np.zeros(shape, np.int64).reshape(-1)
        for r in kept.select("vector").mapInArrow(total, "place long, total long").groupBy("place").agg(
                F.sum("total").alias("total")).collect():
            sums[r["place"]] = r["total"]
        sums = sums.reshape(shape)
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode_vectors(rows: DataFrame, codebooks: np.ndarray, keep: list[str], vector_col: str = "embedding") -> DataFrame:
    """row (the columns in keep), code and error of every usable vector.

    code has two hex digits per part, the index of its nearest entry; error is the sum of the squared
    distances.  Rows whose vector is null, or holds a null or a number that is not finite, are left out.
    A vector shorter than the longest counts as ending in zeros; components beyond about a million
    count as that much.
    """
    parts, _, length = codebooks.shape

    def work(batch: pa.RecordBatch) -> dict:
        numbers = whole_numbers(batch.column(1), parts * length, parts)
        found = [nearest(numbers[:, part], book) for part, book in enumerate(codebooks)]
        code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
        return {"row": batch.column(0), "error": np.sum([far for _, far in found], axis=0, dtype=np.int64),
                "code": [code[i:i + 2 * parts] for i in range(0, len(code), 2 * parts)]}

    kept = usable(rows, vector_col).select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), vector_col)
    return map_slices(kept, f"row {kept.schema['row'].dataType.simpleString()}, code string, error long", work)
