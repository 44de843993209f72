"""Find texts with nearly equal SimHash fingerprints by comparing them at the anchors of a covering code.

A fingerprint has two halves of 31 bits (two more bits belong to neither).  If two fingerprints
differ in at most four bits, they differ in at most two bits of the first half or in at most one
of the second.  The anchors of a half are the words of the perfect Hamming code of length 31:
every value is within one bit, the covering radius, of exactly one anchor, its home.  A
fingerprint also visits every anchor within that radius plus the bits that may differ, so two
similar ones always meet at the home of either, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rsvpflow.llm.components import connected_components, stored
from rsvpflow.llm.shingles import word_lists
from rsvpflow.llm.texts import map_slices

#: Length of the code, its covering radius, and the bits of an anchor's number.
LENGTH, RADIUS, ANCHOR_BITS = 31, 1, 26
#: Where each half begins, and how many of its bits may differ.
HALVES = ((0, 2), (LENGTH, 1))
#: Bits in which linked fingerprints may differ: one more cannot leave both halves above their share.
MOST = sum(bits + 1 for _, bits in HALVES) - 1
#: Pairs of fingerprints that are compared in one step.
PAIRS = 1 << 21

_LANES = np.arange(8) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the text's shingles of so many words."""
    seen, total, before = np.zeros(8 * 256, np.int64), 0, []
    for found in word_lists(text):
        found = before + found
        before = found[1 - words:] if words > 1 else []
        runs = map(b" ".join, zip(*[found[i:] for i in range(words)]))
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(seed)), np.uint64)
        total += len(hashes)
        seen += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=len(seen))
    if not total:
        return xxh64_intdigest(b" ".join(before), seed) if before else 0
    often = 2 * np.einsum("lv,vb->lb", seen.reshape(8, 256), _BITS).ravel() > total
    return int(np.packbits(often, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and fingerprint (a long) of every text.

    Words are divided by ASCII white space, A to Z in lower case.  A text with fewer words than a
    shingle counts as one shingle; one without words, or null, has the fingerprint 0.
    """
    def work(batch: pa.RecordBatch) -> dict:
        found = [fingerprint(t or b"", words, seed) for t in batch.column(1).to_pylist()]
        return {"id": batch.column(0), "fingerprint": np.array(found, np.uint64).view(np.int64)}

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_slices(rows, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long", work)


def syndromes(half: np.ndarray) -> np.ndarray:
    """Which bit of each value has to change to make it an anchor: 1 to LENGTH, or 0 for an anchor."""
    out = np.zeros(len(half), np.int64)
    for bit in range(LENGTH):
        out ^= np.where(half >> np.uint64(bit) & np.uint64(1), bit + 1, 0)
    return out


def numbers(half: np.ndarray) -> np.ndarray:
    """The bits that tell anchors apart: all but those whose place, from 1, is a power of two."""
    out, n = np.zeros(len(half), np.int64), 0
    for bit in range(LENGTH):
        if (bit + 1) & bit:
            out |= (half >> np.uint64(bit) & np.uint64(1)).astype(np.int64) << n
            n += 1
    return out


@cache
def changes(reach: int) -> np.ndarray:
    """For each syndrome, the numbers of all changes of up to reach bits that lead to an anchor, its home first."""
    masks = np.array([sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(LENGTH), n)], np.uint64)
    leads_to = syndromes(masks)
    found = [numbers(masks[leads_to == s]) for s in range(LENGTH + 1)]
    return np.array([np.pad(f, (0, max(map(len, found)) - len(f)), mode="edge") for f in found])


def anchors(prints: np.ndarray, half: int) -> np.ndarray:
    """Numbers of the anchors of a half that each fingerprint visits, its home in the first column; some come twice."""
    start, bits = HALVES[half]
    value = prints.view(np.uint64) >> np.uint64(start) & np.uint64((1 << LENGTH) - 1)
    return (numbers(value)[:, None] ^ changes(RADIUS + bits)[syndromes(value)]) + (half << ANCHOR_BITS)


def homes(prints: DataFrame) -> bytes:
    """A bitmap of the anchors that are the home of a fingerprint: 8 MB a half, whatever the number of fingerprints."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            for half in range(len(HALVES)):
                yield pa.RecordBatch.from_pydict({"place": anchors(found, half)[:, 0]})

    place = F.col("place") + 1
    pieces = prints.select("fingerprint").mapInArrow(find, "place long").groupBy(
        F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((len(HALVES) << ANCHOR_BITS - 15, 1 << 12), np.uint8)
    for r in pieces.toLocalIterator():
        bitmap[r["piece"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bitmap.tobytes()


def visits(prints: DataFrame) -> DataFrame:
    """place (an anchor), guest (0 at home, else 1) and fingerprint; anchors that are nobody's home get no guests."""
    shipped = prints.sparkSession.sparkContext.broadcast(homes(prints))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shipped.value, np.uint8)
        for batch in batches:
            every = batch.column(0).to_numpy()
            for start in range(0, len(every), 4096):
                some = every[start:start + 4096]
                for half in range(len(HALVES)):
                    at = anchors(some, half)
                    row, column = np.nonzero(bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                    yield pa.RecordBatch.from_pydict({
                        "place": at[row, column], "guest": (column > 0).astype(np.int8), "fingerprint": some[row]})

    return prints.select("fingerprint").mapInArrow(work, "place long, guest byte, fingerprint long")


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the links a - b, at most one per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        if (low == least[left]).all() and (low == least[right]).all():
            moved = least != np.arange(len(nodes))
            return nodes[moved], nodes[least[moved]]
        for side in (left, right):
            np.minimum.at(least, least[side], low)
            np.minimum.at(least, side, low)
        least = least[least]


def compare_runs(place: np.ndarray, guest: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between those at home and all present, for rows sorted by place and guest."""
    start = np.flatnonzero(np.diff(place, prepend=-1))
    present = np.diff(start, append=len(place))
    home = np.add.reduceat(guest == 0, start, dtype=np.int64)
    pairs = home * present
    run_ends = np.cumsum(pairs)
    for first in range(0, int(run_ends[-1]), PAIRS):
        pair = np.arange(first, min(first + PAIRS, run_ends[-1]))
        run = np.searchsorted(run_ends, pair, side="right")
        host, other = np.divmod(pair - (run_ends - pairs)[run], present[run])
        a, b = prints[start[run] + host], prints[start[run] + other]
        near = (a != b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= MOST)
        if near.any():
            yield joined(a[near], b[near])


def links(prints: DataFrame) -> DataFrame:
    """Links a - b between similar fingerprints that connect as much as all such links; prints holds each one once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        for batch in (b for b in batches if b.num_rows):
            columns = [c.to_numpy() for c in batch.columns]
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last or waiting and columns[0][0] != waiting[0][0][0]:
                whole = [np.concatenate(c) for c in zip(*waiting, [c[:last] for c in columns])]
                waiting = []
                for a, b in compare_runs(*whole):
                    yield pa.RecordBatch.from_pydict({"a": a, "b": b})
            waiting.append([c[last:] for c in columns])
        for a, b in compare_runs(*[np.concatenate(c) for c in zip(*waiting)]) if waiting else ():
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    met = visits(prints).repartition("place").sortWithinPartitions("place", "guest")
    return met.mapInArrow(work, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 4, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicates: id, fingerprint (16 hex digits) and component_id, the least id that links lead to.

    Two documents are linked if their fingerprints differ in at most MOST bits.  Texts without words
    have the fingerprint 0 and are linked like all others.  Rows that share an id stay separate; a null id is never
    a component_id unless a whole group has none.
    """
    every = stored(fingerprints(docs, words, seed, id_col, text_col), "fingerprints")
    firsts = stored(every.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    groups = connected_components(links(firsts)).withColumnRenamed("node", "fingerprint")
    placed = firsts.join(groups, "fingerprint", "left").withColumn("place", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("place").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "place").select("fingerprint", "component_id")
    return every.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
