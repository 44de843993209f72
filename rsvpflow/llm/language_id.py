"""Identify languages with hyperdimensional profiles.

Every letter has a fixed random vector of signs.  The vector of three letters
binds them: it is the product of the first one's vector rotated twice, the
second one's rotated once and the third one's.  A text's vector bundles (adds)
those of all its letter triples, words being padded on both sides; a language's
prototype bundles its texts.  A text belongs to the prototype of largest cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.shingles import blocks
from rsvpflow.llm.texts import annotate, map_slices

UNKNOWN = "und"
#: Binary logarithms of the lengths between which scores are judged by length.
SHORTEST, LONGEST = 6, 12
_CLASSES = 256
_BLOCK_TEXTS = 256
#: Letter triples whose vectors are made at a time.
_TRIPLES = 8192


@dataclass(frozen=True)
class Profiles:
    """Prototypes by language: a row of vectors for each name."""

    names: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """A class from 1 for every letter of Unicode, 0 for everything else."""
    return np.array([1 + i % (_CLASSES - 1) if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint8)


@lru_cache(maxsize=1)
def _letter_vectors(dims: int) -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (_CLASSES, dims))


def text_vectors(texts: list[str | None], dims: int) -> np.ndarray:
    """The bundled vector of each text, scaled to length 1; all zero for a text without letters."""
    out = np.zeros((len(texts), dims), dtype=np.float32)
    for part in blocks(texts):
        for start in range(part.start, part.stop, _BLOCK_TEXTS):
            some = texts[start:min(part.stop, start + _BLOCK_TEXTS)]
            out[start:start + len(some)] = _bundle(some, dims)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _bundle(texts: list[str | None], dims: int) -> np.ndarray:
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    classes = _letter_classes()[points].astype(np.uint32)
    middle = np.flatnonzero(classes)
    triples = classes[middle - 1] << 16 | classes[middle] << 8 | classes[middle + 1]
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    keys = np.sort(np.searchsorted(text_ends, middle).astype(np.uint32) << 24 | triples)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else keys
    found, columns = np.unique(keys[first] & 0xFFFFFF, return_inverse=True)
    counts = np.diff(np.r_[first, len(keys)]).astype(np.float32)
    order = np.argsort(columns, kind="stable")
    letters, out = _letter_vectors(dims), np.zeros((len(texts), dims), dtype=np.float32)
    for start in range(0, len(found), _TRIPLES):
        some = found[start:start + _TRIPLES]
        here = order[slice(*np.searchsorted(columns, [start, start + len(some)], sorter=order))]
        times = np.zeros((len(texts), len(some)), dtype=np.float32)
        times[keys[first[here]] >> 24, columns[here] - start] = counts[here]
        bound = np.roll(letters, 2, axis=1)[some >> 16]
        bound *= np.roll(letters, 1, axis=1)[some >> 8 & 255]
        bound *= letters[some & 255]
        out += times @ bound
    return out


def _labelled(docs: DataFrame, label_col: str, text_col: str) -> DataFrame:
    """All texts that have a label: label, text."""
    return docs.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")).where(
        "label is not null and text is not null")


def learn_profiles(docs: DataFrame, label_col: str = "lang", text_col: str = "text", dims: int = 1024) -> Profiles:
    """Learn one prototype per label from all of its texts.

    Rows without a label or a text teach nothing; without any other row there are no prototypes.
    """
    def work(batch):
        labels = np.array(batch.column(0).to_pylist(), dtype=object)
        vectors = text_vectors(batch.column(1).to_pylist(), dims)
        names = sorted(set(labels))
        return {"label": np.repeat(np.array(names, dtype=object), dims), "place": np.tile(np.arange(dims), len(names)),
                "value": np.concatenate([vectors[labels == n].sum(axis=0) for n in names]).astype(float)}

    parts = map_slices(_labelled(docs, label_col, text_col), "label string, place int, value double", work)
    sums = parts.groupBy("label", "place").agg(F.sum("value").alias("value")).collect()
    names = sorted({r["label"] for r in sums})
    vectors = np.zeros((len(names), dims), dtype=np.float32)
    rows = {name: i for i, name in enumerate(names)}
    for r in sums:
        vectors[rows[r["label"]], r["place"]] = r["value"]
    return Profiles(names, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, profiles: Profiles, keep: list[str], text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``row`` with the columns keep, lang_pred, score (the cosine, 0 at least).

    A null text, one without letters, or any text when nothing was learnt is "und" with score 0.
    """
    def work(texts):
        vectors = text_vectors(texts, profiles.vectors.shape[1])
        cosines = vectors @ profiles.vectors.T if profiles.names else np.zeros((len(texts), 1))
        known = vectors.any(axis=1) & bool(profiles.names)
        names = np.array(profiles.names or [UNKNOWN], dtype=object)
        return {"lang_pred": np.where(known, names[cosines.argmax(axis=1)], UNKNOWN),
                "score": np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)}

    return annotate(docs, keep, text_col, "lang_pred string, score double", work)


def is_clear(docs: DataFrame, profiles: Profiles, length: Column, label_col: str = "lang",
             text_col: str = "text", share: float = 0.6) -> Column:
    """Whether lang_pred and score of identify show a text of this length to be in that language.

    The score must reach a share of the median that all of the language's labelled texts have when cut to
    about the same length; texts in other languages have about a quarter of it.  True for texts
    of under 2 ** SHORTEST characters, whose scores tell too little.
    """
    if not profiles.names:
        return F.lit(True)
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST))).alias("size")
    cut = _labelled(docs, label_col, text_col).select("label", "text", sizes).where("length(text) >= shiftleft(1, size)").select(
        "label", "size", F.expr("left(text, shiftleft(1, size))").alias("text"))
    medians = identify(cut, profiles, ["label", "size"]).groupBy("row.label", "row.size").agg(
        F.percentile_approx("score", 0.5).alias("score")).collect()
    found = {(r["label"], r["size"]): share * r["score"] for r in medians}
    least = []
    for name in profiles.names:
        score = 0.0
        for size in range(SHORTEST, LONGEST + 1):  # without texts of a length, that of shorter ones holds
            score = found.get((name, size), score)
            least += [F.lit(f"{size} {name}"), F.lit(score)]
    size = F.least(F.length(F.bin(length)) - 1, F.lit(LONGEST))
    return F.col("score") >= F.coalesce(F.create_map(*least)[F.concat_ws(" ", size, "lang_pred")], F.lit(0.0))
