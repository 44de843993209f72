"""Vector codes against plain distances to all entries."""

import math
import random

import pytest

from rsvpflow.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by brute force; vectors by id."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [(best(v[p], book)[1], v[p]) for v in cut.values()]
            books[p] = [tuple(sum(c) // len(mine) for c in zip(*mine)) if (mine := [v for i, v in chosen if i == e]) else old
                        for e, old in enumerate(book)]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("length, parts, entries", [(12, 4, 8), (10, 2, 64), (4, 4, 3)])
def test_codes_equal_brute_force(spark, length, parts, entries):
    """Made up for the test: random vectors with ties and copies, and some that cannot be used."""
    draw = random.Random(length)
    good = {i: [draw.choice([draw.uniform(-1, 1), 0.25, -0.5]) for _ in range(length)] for i in range(0, 120, 2)}
    good[200] = good[0]
    bad = {1: None, 3: [None] * length, 5: [float("nan")] + [0.0] * (length - 1), 7: [float("-inf")] * length}
    rows = spark.createDataFrame([(i, v, "x") for i, v in {**good, **bad}.items()], "vec_id long, embedding array<double>, row string")
    codebooks = vector_codes.learn_codebooks(rows.repartition(3), parts, entries)
    found = vector_codes.encode_vectors(rows, codebooks, ["vec_id", "row"]).select("row.*", "code", "error").collect()
    codes, books = plain_codes(good, parts, entries, 2)
    assert [[tuple(e) for e in book] for book in codebooks.tolist()] == books
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == len(good)


def test_odd_lengths_and_sizes(spark):
    """A short vector ends in zeros, and huge components do not overflow."""
    rows = spark.createDataFrame([(1, [1e30, 1.0, 2.0, 3.0, 4.0]), (2, [-1e30]), (3, []), (3, [])], "vec_id long, embedding array<double>")
    codebooks = vector_codes.learn_codebooks(rows, parts=2, entries=4)
    found = vector_codes.encode_vectors(rows, codebooks, ["vec_id"]).collect()
    assert [r.error for r in found] == [0, 0, 0, 0]


def test_no_vectors(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    codebooks = vector_codes.learn_codebooks(rows)
    assert codebooks.size == 0 and vector_codes.encode_vectors(rows, codebooks, ["vec_id"]).count() == 0
