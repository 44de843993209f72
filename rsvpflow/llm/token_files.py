"""Store the token ids of a corpus as ORC files in document order, and read them back.

The files hold one row per document: its id, the number of its tokens and the
ids, which ORC run-length encodes.  Row indexes and a Bloom filter on the
document id let a reader skip stripes; stripes are read in parallel.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rsvpflow.llm.shingles import blocks
from rsvpflow.llm.texts import map_slices

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


#: The letters before this one stay one letter each in lower case.
LATIN = "\u0130"
#: A to Z in lower case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WordEncoder:
    """Whole texts through a tokenizer that drops white space, asking the library once per distinct word.

    Only for tokenizers in which no token spans white space, so that a text's ids are those of its words,
    which ignore case and take punctuation behind a letter or digit as a word of its own.
    """

    def __init__(self, file: bytes, end_id: int, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_buffer(file)
        model, vocabulary = json.loads(file)["model"], self.tokenizer.get_vocab()
        suffix = model.get("end_of_word_suffix") or "\0"
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.end, self.limit = array("I", [end_id]).tobytes(), limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids and the end id, as little-endian unsigned 32-bit integers."""
        words = [words_of(t or "") for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + 2 * len(new) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 4))  # the words met first are the frequent ones
            new = set().union(*words).difference(self.known)
        parts = {word: cut for word in new if (cut := closing(word))}
        self.look_up((new - parts.keys()).union(*parts.values()).difference(self.known))
        for word, (core, end) in parts.items():
            self.known[word] = self.known[core] + self.known[end]
        return [b"".join(map(self.known.__getitem__, w)) + self.end for w in words]

    def look_up(self, words: set[str]) -> None:
        """Ask the library for the ids of words: at once for all that are Latin letters only, as the end of each can be told."""
        plain = [w for w in words if w.isalpha() and max(w) < LATIN] if self.ends_word.any() else []
        others = list(words.difference(plain))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(plain, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))


def words_of(text: str) -> list[str]:
    """The words between spaces and line ends, A to Z in lower case; special tokens count only as they are written."""
    if "<|" not in text:
        text = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")
    return text.replace("\n", " ").split(" ")


def closing(word: str) -> tuple[str, str] | None:
    """A word and the punctuation that ends it, if a letter or digit comes before that."""
    core = word.rstrip(punctuation)
    if core != word and core and core[-1] < LATIN and core[-1].isalnum() and "<|" not in word:
        return core, word[len(core):]
    return None


@lru_cache(maxsize=1)
def _encoder(file: bytes, end_id: int) -> WordEncoder:
    return WordEncoder(file, end_id)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append end_id and write the ids as ORC to the new folder path.

    File after file holds the documents in ascending id order, rows without an id first.  A null
    or empty text has the end id alone.  Rows that share an id stay separate rows side by side.
    """
    with open(tokenizer_file, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batch):
        encoder, texts = _encoder(file.value, end_id), batch.column(1).to_pylist()
        ids = [np.frombuffer(x, "<i4") for part in blocks(texts) for x in encoder.encode(texts[part])]
        return {"doc_id": batch.column(0), "n_tokens": [len(x) for x in ids], "ids": ids}

    kind = docs.schema[id_col].dataType.simpleString()
    in_order = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    encoded = map_slices(in_order, f"doc_id {kind}, n_tokens long, ids array<int>", work)
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: doc_id, n_tokens, ids."""
    return spark.read.orc(path)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the token stream of the files at path: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it.  The files' totals, one row per file, are
    summed first, from the small column alone; then each file's documents are summed on their own.
    """
    stored = read_token_files(spark, path).withColumn("file", F.col("_metadata.file_name"))
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))

    def work(batch):
        ids = batch.column(3)
        ends = ids.offsets.to_numpy()
        values = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
        return {"doc_id": batch.column(0), "file": batch.column(1), "n_tokens": batch.column(2),
                "ids_crc32": [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]}

    kind = stored.schema["doc_id"].dataType.simpleString()
    sums = map_slices(stored.select("doc_id", "file", "n_tokens", "ids"),
                      f"doc_id {kind}, file string, n_tokens long, ids_crc32 long", work)
    so_far = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, -1)
    return sums.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(so_far), F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")
