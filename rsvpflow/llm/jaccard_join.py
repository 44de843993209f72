"""Link documents whose sets of word shingles are similar, exactly, and find the groups that links form.

The range of hashes is divided into as many parts for all documents of about one size.
If two sets differ in at most d shingles, at most d parts differ.  So each set is indexed
by the whole content of its first d + k parts with two or more shingles, and a similar
pair has to meet k times.  Unrelated texts often share a shingle by chance, and the more texts
there are, the more so; they hardly ever share the whole content of a part.  Parts with two rare
shingles are taken first, as widespread passages would bring unrelated texts together.  A set with
too few of those is also indexed by parts with any shingles, and one with too few of these by single shingles.
The whole sets then decide about each pair.

Which shingles are frequent is read from a table of counters of fixed size that
covers all documents.  It decides about speed alone, never about results.

A set takes more room than its text.  So none is stored: each pass makes the sets from the texts
again, and only those of documents with a possible partner are shuffled, once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rsvpflow.llm.components import connected_components, stored
from rsvpflow.llm.shingles import mix, shingle_sets
from rsvpflow.llm.texts import map_slices, slices

#: Bits of a shingle's hash that are stored.
HASH_BITS = 48
#: Counters of the frequency table, as a power of two, and the counters that travel in one row.
TABLE_BITS, PART = 22, 1 << 16
#: Common index entries that a pair needs; sets smaller than SMALL need one.
MEETINGS, SMALL = 3, 128
#: Documents under one index entry up to which its pairs are formed one by one.
FEW = 40
#: Documents compared with one another in one step.
BLOCK = 500


def pack(shingles: np.ndarray) -> bytes:
    """Sorted hashes cut to HASH_BITS, in as few bytes."""
    return np.unique(shingles >> np.uint64(64 - HASH_BITS)).view(np.uint8).reshape(-1, 8)[:, :HASH_BITS // 8].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The hashes that pack has stored."""
    parts = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BITS // 8)
    whole = np.zeros((len(parts), 8), np.uint8)
    whole[:, :HASH_BITS // 8] = parts
    return whole.view("<u8").ravel()


def counters(shingles: np.ndarray) -> np.ndarray:
    """The counter in the frequency table that each shingle falls on."""
    return shingles >> np.uint64(HASH_BITS - TABLE_BITS)


def packed_sets(texts: list[str | None], words: int) -> Iterator[tuple[int | None, bytes]]:
    """Each text's node, a hash of its set of shingles (null if that is empty), and the packed set."""
    for shingles in shingle_sets(texts, words):
        packed = pack(shingles)
        yield xxhash.xxh3_64_intdigest(packed) - (1 << 63) if packed else None, packed


def document_nodes(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """id, node and n_shingles of every document."""
    def work(batch):
        nodes, sets = zip(*packed_sets(batch.column(1).to_pylist(), words))
        return {"id": batch.column(0), "node": nodes, "n_shingles": [len(s) * 8 // HASH_BITS for s in sets]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, text_col), f"id {kind}, node long, n_shingles int", work)


def frequency_table(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all texts fall on each of 2^TABLE_BITS counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in slices(batches):
            packed = b"".join(s for _, s in packed_sets(batch.column(0).to_pylist(), words))
            total += np.bincount(counters(unpack(packed)).astype(np.int64), minlength=len(total)).astype(np.uint32)
        parts = [zlib.compress(p.tobytes(), 1) for p in np.split(total, len(total) // PART)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), "<u4")
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int32()),
            "counts": pa.array([zlib.compress(s.astype("<u4").tobytes(), 1) for s in sums.values()], pa.binary())})

    counted = texts.mapInArrow(count, "part int, counts binary")
    rows = counted.repartition("part").mapInArrow(add, "part int, counts binary").collect()
    table = np.zeros(1 << TABLE_BITS, np.uint32)
    for r in rows:
        table[r["part"] * PART:(r["part"] + 1) * PART] = np.frombuffer(zlib.decompress(r["counts"]), "<u4")
    return table


def index_entries(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a set: similar sets that are not equal share MEETINGS of them, or one if either is SMALL.

    Sizes fall into classes from one power of two to the next.  A set also has entries of
    the larger classes that similar sets may be in.
    """
    n = len(shingles)
    different = n * (100 - percent) // percent
    if not different:
        return shingles[:0]
    needed = MEETINGS if n >= SMALL else 1
    contents, found = mix(shingles), []
    size = 1 << n.bit_length() - 1
    while size * percent <= 100 * n:
        parts = (shingles >> np.uint64(HASH_BITS - 32)) * np.uint64(max(1, size * 10 // 13)) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(parts[1:] != parts[:-1]) + 1])
        whole = np.add.reduceat(contents, starts)
        lengths = np.diff(starts, append=n)
        for kind, counted in enumerate((np.add.reduceat(~frequent, starts, dtype=np.int64), lengths)):
            usable = whole[counted >= 2]
            found.append(mix(usable[:different + needed] + np.uint64(4 * size + kind)))
            if len(usable) >= different + needed:
                break
        else:
            single = np.concatenate([contents[~frequent], contents[frequent]])[:n * (100 - percent) // 100 + needed]
            found.append(mix(single + np.uint64(4 * size + 2)))
        size *= 2
    return np.concatenate(found)


def entries(texts: DataFrame, words: int, table: np.ndarray, percent: int) -> DataFrame:
    """Index entries of all texts' sets: entry, node, n."""
    usual = table.mean()
    often = np.packbits(table > usual + 4 * np.sqrt(usual) + 4)
    shipped = texts.sparkSession.sparkContext.broadcast(often.tobytes())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(np.frombuffer(shipped.value, np.uint8)).astype(bool)
        seen: set[int] = set()
        for batch in slices(batches):
            out, nodes, sizes = [], [], []
            for node, packed in packed_sets(batch.column(0).to_pylist(), words):
                if node is None or node in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                shingles = unpack(packed)
                out.append(index_entries(shingles, often[counters(shingles)], percent))
                nodes.append(node)
                sizes.append(len(shingles))
            if out:
                lengths = [len(x) for x in out]
                yield pa.RecordBatch.from_pydict({
                    "entry": np.concatenate(out).view("<i8"), "node": np.repeat(np.array(nodes, "<i8"), lengths),
                    "n": np.repeat(np.array(sizes, "<i4"), lengths)})

    return texts.mapInArrow(work, "entry long, node long, n int")


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def pairs_by_meeting(index: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that meet often enough under entries of few documents: a, b."""
    few = index.where(F.col("documents") <= FEW)
    left = few.select("entry", F.col("node").alias("a"), F.col("n").alias("n_a"))
    right = few.select("entry", F.col("node").alias("b"), F.col("n").alias("n_b"))
    sizes_fit = (100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))
    met = left.join(right, "entry").where((F.col("a") < F.col("b")) & sizes_fit)
    meetings = met.groupBy("a", "b").agg(F.count("*").alias("met"), F.min(F.least("n_a", "n_b")).alias("n"))
    return meetings.where((F.col("met") >= MEETINGS) | (F.col("n") < SMALL)).select("a", "b")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of left shares with each of right."""
    out = np.zeros((len(left), len(right)), np.float32)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(shared), 8192):
        some = shared[start:start + 8192]
        sides = []
        for sets in (left, right):
            has = np.zeros((len(sets), len(some)), np.float32)
            for i, s in enumerate(sets):
                at = np.searchsorted(some, s)
                has[i, at[some[np.minimum(at, len(some) - 1)] == s]] = 1
            sides.append(has)
        out += sides[0] @ sides[1].T
    return out


def compare_candidates(candidates: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the nodes that candidates (a, b) connect: a, b.  Their sizes stand in nodes, their sets come from texts.

    Such a family, mostly copies of one text with changes, is split into blocks by size, and each
    two of its blocks are compared as a whole, so a set travels once for each block it meets rather
    than for each pair.  A step returns links that connect as much as all.
    """
    families = connected_components(candidates)
    sized = families.join(nodes.select("node", F.col("n_shingles").alias("n")), "node").dropDuplicates(["node"])
    place = F.row_number().over(Window.partitionBy("component").orderBy("n", "node")) - 1
    blocks = stored(sized.withColumn("block", (place / BLOCK).cast("int")), "families")
    spans = blocks.groupBy("component", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    later = spans.select("component", F.col("block").alias("other"), F.col("low").alias("other_low"))
    steps = spans.join(later, "component").where(
        (F.col("block") <= F.col("other")) & (100 * F.col("high") >= percent * F.col("other_low")))
    sides = F.explode(F.array_distinct(F.array("block", "other"))).alias("side")
    steps = steps.select("component", "block", "other", sides)
    members = blocks.select("component", F.col("block").alias("side"), "node").join(steps, ["component", "side"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows["block"].iat[0], rows["other"].iat[0]
        a, b = rows[rows["side"] == first], rows[rows["side"] == second]
        x, y = ([unpack(s) for s in side["shingles"]] for side in (a, b))
        near = similar(common_counts(x, y), np.array([[len(s)] for s in x]), np.array([len(s) for s in y]), percent)
        return pd.DataFrame(spanning_links(near, a["node"].tolist(), b["node"].tolist()), columns=["a", "b"], dtype="int64")

    return members.join(marked_sets(texts, words, blocks.select("node")), "node").groupBy("component", "block", "other").applyInPandas(
        compare, "a long, b long")


def spanning_links(near: np.ndarray, rows: list[int], columns: list[int]) -> list[tuple[int, int]]:
    """Of the links that near marks between rows and columns, enough to connect what all connect."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = x = above.get(y, y)
        return x

    links = []
    for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))):
        x, y = top(rows[i]), top(columns[j])
        if x != y:
            above[x] = y
            links.append((rows[i], columns[j]))
    return links


def jaccard_groups(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of similar documents: id, n_shingles, component_id (the least id that links lead to).

    Two documents are linked if their distinct word shingles have a Jaccard similarity of at least
    percent.  A text shorter than a shingle is one as a whole; a null text, or one without words, has
    none and is linked with nothing.  Rows that share an id stay separate.  A null id is never a component_id
    unless a whole group has none.
    """
    nodes = stored(document_nodes(docs, words, id_col, text_col), "nodes")
    texts = docs.select(text_col)
    index = entries(texts, words, frequency_table(texts, words), percent)
    documents = F.count("*").over(Window.partitionBy("entry")).alias("documents")
    index = stored(index.select("*", documents).where("documents > 1"), "index")
    crowded = index.where(F.col("documents") > FEW)
    firsts = crowded.groupBy("entry").agg(F.min("node").alias("b"))
    crowds = crowded.join(firsts, "entry").select(F.col("node").alias("a"), "b").where("a <> b").distinct()
    candidates = stored(pairs_by_meeting(index, percent).union(crowds), "candidates")
    groups = connected_components(compare_candidates(candidates, nodes, texts, words, percent))
    placed = nodes.select("id", "n_shingles", "node").join(groups, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("place"))
    firsts = placed.where("place is not null").groupBy("place").agg(F.min("id").alias("first"))
    return placed.join(firsts, "place", "left").select(
        F.col("id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("place").isNull(), F.col("id")).otherwise(F.col("first")).alias("component_id"))


def marked_sets(texts: DataFrame, words: int, wanted: DataFrame, bits: int = 25) -> DataFrame:
    """node and shingles of the texts whose nodes are in wanted, once each, and of a few others.

    A bitmap of fixed size marks the wanted hashes, so that few other sets are shuffled.
    """
    slot = F.shiftrightunsigned("node", 64 - bits) + 1
    pieces = wanted.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for r in pieces:
        bitmap[r["piece"] - 1] = np.frombuffer(r["bits"], np.uint8)
    shipped = texts.sparkSession.sparkContext.broadcast(bitmap.tobytes())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(np.frombuffer(shipped.value, np.uint8), bitorder="little")
        seen: set[int] = set()
        for batch in slices(batches):
            nodes, sets = [], []
            for node, packed in packed_sets(batch.column(0).to_pylist(), words):
                if node is None or node in seen or not marks[(node & (1 << 64) - 1) >> 64 - bits]:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                nodes.append(node)
                sets.append(packed)
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "shingles": pa.array(sets, pa.binary())})

    return texts.mapInArrow(work, "node long, shingles binary").dropDuplicates(["node"])
