"""Count byte-pair tokens per text by merging over a heap and a linked list, without making any token ids."""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from rsvpflow.llm.bpe_splits import PIECES, split_words
from rsvpflow.llm.texts import Memo, map_slices

_PLACE = (1 << 32) - 1
_SYMBOL = (1 << 20) - 1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class TokenCounter:
    """Token counts under the merges of a byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, file: bytes):
        parts = json.loads(file)
        ids = parts["model"]["vocab"]
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.symbols = [ids[c] for c in byte_letters()]
        self.merges = {
            ids[a] << 20 | ids[b]: rank << 20 | ids[a + b]
            for rank, (a, b) in enumerate(parts["model"]["merges"])}
        self.later = Memo(self._count_part, 1_000_000)

    def count(self, text: str | None) -> int:
        """Tokens of a text; the string of a special token counts as one, as the library has it by default."""
        if not text:
            return 0
        for token in self.special:
            if token in text:
                rest = text.split(token)
                return len(rest) - 1 + sum(map(self.count, rest))
        first, *later = split_words(text)
        return sum(map(self.count_piece, PIECES.findall(first))) + sum(map(self.later.__getitem__, later))

    def _count_part(self, part: str) -> int:
        """Tokens of a part and the space before it; its first piece is mostly a word met elsewhere too."""
        head, *rest = PIECES.findall(" " + part)
        return self.later[head[1:]] + sum(map(self.count_piece, rest)) if rest else self.count_piece(head)

    def count_piece(self, text: str) -> int:
        """Initial symbols less merges: pop the lowest-rank pair, join it, push the pairs it forms with its neighbours."""
        piece = text.encode("utf-8", "surrogatepass")
        merges, n = self.merges, len(piece)
        symbols = [self.symbols[b] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found >> 20) << 32 | i for i in range(n - 1)
                if (found := merges.get(symbols[i] << 20 | symbols[i + 1])) is not None]
        heapify(heap)
        merged = 0
        while heap:
            lowest = heappop(heap)
            i = lowest & _PLACE
            j = after[i]
            if symbols[i] < 0 or j == n:
                continue
            found = merges.get(symbols[i] << 20 | symbols[j])
            if found is None or found >> 20 != lowest >> 32:
                continue  # one of the two has been merged since
            merged += 1
            symbols[i], symbols[j] = found & _SYMBOL, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := merges.get(symbols[i] << 20 | symbols[k])) is not None:
                    heappush(heap, (right >> 20) << 32 | i)
            if (h := before[i]) >= 0 and (left := merges.get(symbols[h] << 20 | symbols[i])) is not None:
                heappush(heap, (left >> 20) << 32 | h)
        return n - merged


@lru_cache(maxsize=1)
def _counter(file: bytes) -> TokenCounter:
    return TokenCounter(file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Size of every whole text in bytes and tokens: id, n_bytes, n_tokens, over_limit.

    One row per input row, whatever its id; a null or empty text has no bytes and no tokens.
    """
    with open(tokenizer_file, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batch):
        counter = _counter(file.value)
        texts = batch.column(1).to_pylist()
        counts = [counter.count(t) for t in texts]
        return {"id": batch.column(0), "n_tokens": counts, "over_limit": [n > limit for n in counts],
                "n_bytes": [len((t or "").encode("utf-8", "surrogatepass")) for t in texts]}

    kind = docs.schema[id_col].dataType.simpleString()
    counted = map_slices(docs.select(id_col, text_col),
                         f"id {kind}, n_bytes long, n_tokens long, over_limit boolean", work)
    return counted.withColumnRenamed("id", id_col)
