"""Encode texts to byte-level BPE ids and back, as a reduction over a tree of text halves.

Two encoded neighbours are joined by encoding anew only a window around their
boundary.  The window is large enough once its outermost tokens form settled
pairs with the tokens outside it, a pair being settled if its own bytes encode
to just these two tokens.  That suffices for the whole: merging always takes the
lowest rank, the leftmost first, so up to the first merge across a token boundary
each token's bytes merge as they would alone.  This first merge would also come
first across the boundary when only the two tokens beside it are encoded, and
then the pair would not be settled.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from rsvpflow.llm.bpe_splits import PIECES, split_words
from rsvpflow.llm.texts import Memo, map_slices


class BpeCodec:
    """Encoder and decoder for a rank file: a base64 token and its rank, which is its id, on each line."""

    def __init__(self, file: bytes, leaf_bytes: int = 4):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.leaf_bytes = leaf_bytes
        self.later = Memo(self._encode_part, 600_000)
        self.merged = Memo(self.merge, 100_000)  # leaves, windows and pairs of tokens recur in other words
        self.halves = Memo(self.reduce, 200_000)  # and so do halves
        self.pieces = Memo(self.encode_piece, 50_000)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        first, *later = split_words(text)
        return b"".join([*map(self.encode_piece, PIECES.findall(first)), *map(self.later.__getitem__, later)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; halves are decoded on their own and put together."""
        if len(ids) > 1 << 18:
            middle = len(ids) // 8 * 4
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))

    def _encode_part(self, part: str) -> bytes:
        """The ids of a part and the space before it; its first piece is mostly a word met elsewhere too."""
        if part.isascii():
            if part.isalpha():
                return self.encode_piece(" " + part)
            if part[:-1].isalpha() and part[-1] in ".,;:!?":
                return self.later[part[:-1]] + self.pieces[part[-1]]
        head, *rest = PIECES.findall(" " + part)
        if not rest:
            return self.encode_piece(head)
        return b"".join([self.later[head[1:]], *map(self.pieces.__getitem__, rest)])

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        tokens = [data] if data in self.ranks else self.reduce(data)
        return array("I", map(self.ranks.__getitem__, tokens)).tobytes()

    def reduce(self, data: bytes) -> list[bytes]:
        """The tokens of one piece."""
        if len(data) <= self.leaf_bytes:
            return self.merged[data]
        middle = len(data) // 2
        return self.join(self.halves[data[:middle]], self.halves[data[middle:]])

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbours' joint bytes."""
        if self.settled(left[-1], right[0]):
            return left + right  # neighbours within an encoded part always are settled pairs
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merged[b"".join([*left[-i:], *right[:j]])]
            open_left = i < len(left) and not self.settled(left[-i - 1], window[0])
            open_right = j < len(right) and not self.settled(window[-1], right[j])
            if not open_left and not open_right:
                return [*left[:-i], *window, *right[j:]]
            i, j = i * (1 + open_left), j * (1 + open_right)

    def settled(self, a: bytes, b: bytes) -> bool:
        return self.merged[a + b] == [a, b]

    def merge(self, data: bytes) -> list[bytes]:
        """Merge from single bytes: the pair of lowest rank, the leftmost first, until none is left."""
        get, n = self.ranks.get, len(data)
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := get(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not i < middle < end or ends[middle] != end:
                continue  # one of the two has been merged since
            ends[i], ends[middle] = end, 0
            before[end] = i
            if end < n and (rank := get(data[i:ends[end]])) is not None:
                heappush(heap, (rank, i, ends[end]))
            if i and (rank := get(data[before[i]:end])) is not None:
                heappush(heap, (rank, before[i], end))
        tokens, i = [], 0
        while i < n:
            token = data[i:ends[i]]
            tokens.append(self.tokens[self.ranks[token]])  # the one object for it, as many lists are remembered
            i = ends[i]
        return tokens


@lru_cache(maxsize=1)
def _codec(file: bytes) -> BpeCodec:
    return BpeCodec(file)


def _shipped(docs: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: id, ids (binary, little-endian unsigned 32-bit integers).

    One row per input row, whatever its id; a null or empty text has no ids, which is an empty value.
    """
    file = _shipped(docs, rank_file)

    def work(batch):
        codec = _codec(file.value)
        return {"id": batch.column(0), "ids": [codec.encode(t) for t in batch.column(1).to_pylist()]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, text_col), f"id {kind}, ids binary", work).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """Add the decoded bytes to rows of encode_texts: id, ids, decoded (binary; empty where ids is empty or null)."""
    file = _shipped(encoded, rank_file)

    def work(batch):
        codec = _codec(file.value)
        ids = batch.column(1)
        return {"id": batch.column(0), "ids": ids, "decoded": [codec.decode(x or b"") for x in ids.to_pylist()]}

    kind = encoded.schema[id_col].dataType.simpleString()
    decoded = map_slices(encoded.select(id_col, "ids"), f"id {kind}, ids binary, decoded binary", work)
    return decoded.withColumnRenamed("id", id_col)
