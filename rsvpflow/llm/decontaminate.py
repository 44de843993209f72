"""Find documents that contain test items of benchmarks.

An item is contained in a document that has at least a given share of the item's
word shingles.  Items are put into partitions by size.  The largest size u of a
partition sets how many MinHash values, an item's smallest shingle hashes, are
searched for: u less the shingles it must share, plus one.  A document that
contains an item lacks fewer of its shingles than that, so it has one of these
values at least, and no item is missed.  The whole sets then decide.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.shingles import PLAIN_WORDS, blocks, plain, sequence_hashes, shingle_sets, word_hashes
from rsvpflow.llm.texts import map_slices

#: Shingle hashes of items that one pass over the documents searches for (8 bytes each).
BLOCK_HASHES = 4_000_000


def needed(size: int, percent: int) -> int:
    """How many of size shingles make up percent of them."""
    return -(-size * percent // 100)


class ItemIndex:
    """The MinHash values of items, sorted, and the items' whole shingle sets."""

    def __init__(self, packed: bytes, sizes: bytes, percent: int):
        ends = np.cumsum(np.frombuffer(sizes, "<i4"))
        self.sets = np.split(np.frombuffer(packed, "<u8"), ends[:-1])
        self.percent = percent
        by_partition: dict[int, list[int]] = {}
        for i, s in enumerate(self.sets):
            by_partition.setdefault(len(s).bit_length(), []).append(i)
        keys, items = [], []
        for members in by_partition.values():
            largest = max(len(self.sets[i]) for i in members)
            length = largest - needed(largest, percent) + 1
            for i in members:
                smallest = self.sets[i][:length]
                keys.append(smallest)
                items.append(np.full(len(smallest), i))
        keys, items = np.concatenate(keys), np.concatenate(items)
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]

    def contained(self, shingles: np.ndarray) -> list[int]:
        """The items of which a text with these shingles has enough."""
        first = np.searchsorted(self.keys, shingles)
        hits = np.unique(shingles[self.keys[np.minimum(first, len(self.keys) - 1)] == shingles])
        if not len(hits):
            return []
        starts, ends = np.searchsorted(self.keys, hits), np.searchsorted(self.keys, hits, side="right")
        candidates = set().union(*(self.items[a:b].tolist() for a, b in zip(starts, ends)))
        return [i for i in sorted(candidates)
                if np.isin(self.sets[i], shingles).sum() >= needed(len(self.sets[i]), self.percent)]


@lru_cache(maxsize=1)
def _index(packed: bytes, sizes: bytes, percent: int) -> ItemIndex:
    return ItemIndex(packed, sizes, percent)


def find_items(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", words: int = 5,
               percent: int = 80) -> DataFrame:
    """Which items each whole document contains: ``row`` with the columns keep (all by default), and ``items``.

    items is a sorted array of item ids, empty for a clean document and for a null or empty text.
    Words are runs of letters and digits; case and punctuation do not count.  An item of fewer than
    words words matches wherever all of them follow one another.  Items without words or without an id never match.
    """
    keep = docs.columns if keep is None else keep

    def prepare(batch):
        texts = [plain(t) for t in batch.column(1).to_pylist()]
        counts = [n for part in blocks(texts) for n in np.diff(word_hashes(
            [t.encode("utf-8", "surrogatepass") for t in texts[part]], PLAIN_WORDS)[1])]
        return {"id": batch.column(0), "hashes": [s.tobytes() for s in shingle_sets(texts, words, PLAIN_WORDS)],
                "length": [min(n, words) for n in counts]}

    kind = items.schema[item_id_col].dataType.simpleString()
    sets = map_slices(items.select(item_id_col, item_text_col).where(F.col(item_id_col).isNotNull()),
                      f"id {kind}, hashes binary, length int", prepare).where("octet_length(hashes) > 0")
    total = sets.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    n_blocks = max(1, -(-total // (8 * BLOCK_HASHES)))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text_col).alias("text"),
                        F.array().cast(f"array<{kind}>").alias("items"))
    for block in range(n_blocks):
        rows = sets.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).orderBy("id").collect()
        if rows:
            found = _search(found, rows, percent)
    return found.select("row", F.array_sort(F.array_distinct("items")).alias("items"))


def _search(found: DataFrame, rows: list, percent: int) -> DataFrame:
    """One pass over the documents that adds the ids of the items in rows."""
    ids, lengths = [r["id"] for r in rows], sorted({r["length"] for r in rows})  # shingles of short items are shorter
    shipped = found.sparkSession.sparkContext.broadcast((
        b"".join(bytes(r["hashes"]) for r in rows),
        np.array([len(r["hashes"]) // 8 for r in rows], "<i4").tobytes()))

    def work(batch):
        index, texts = _index(*shipped.value, percent), batch.column(1).to_pylist()
        new = []
        for part in blocks(texts):
            hashes, at = word_hashes([plain(t).encode("utf-8", "surrogatepass") for t in texts[part]], PLAIN_WORDS)
            new += [index.contained(np.concatenate([sequence_hashes(hashes[a:b], n) for n in lengths]))
                    for a, b in zip(at[:-1], at[1:])]
        return {"row": batch.column(0), "text": batch.column(1),
                "items": [old + [ids[i] for i in more] for old, more in zip(batch.column(2).to_pylist(), new)]}

    return map_slices(found, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema), work)
