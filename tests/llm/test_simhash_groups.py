"""SimHash fingerprints and groups against comparing all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rsvpflow.llm import shingles, simhash_groups


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """The first position of each one's group by brute force."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force(texts):
    """Made up for the test: random texts, near copies of one, short ones, and nothing."""
    draw = random.Random(7)
    base = [f"w{draw.randrange(900)}" for _ in range(400)]
    values = [" ".join(draw.choices(base, k=draw.randint(1, 30))) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = f"other{draw.randrange(99)}"
        values.append("\t".join(copy))
    values += ["a b c", "A  B\nC", "a", "", " ", None, None, values[0], "é x \x1c y z w"]
    prints = [fingerprint(v) for v in values]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.simhash_groups(texts(values)).collect()}
    assert [found[i] for i in range(len(values))] == [(f"{p:016x}", c) for p, c in zip(prints, components(prints))]


@pytest.mark.parametrize("pairs", [1 << 21, 50])
def test_links_connect_fingerprints_up_to_four_bits_apart(spark, monkeypatch, pairs):
    """Made up for the test: chains of fingerprints, each a few bits from the one before."""
    monkeypatch.setattr(simhash_groups, "PAIRS", pairs)
    draw = random.Random(9)
    prints = [0, (1 << 64) - 1]
    for _ in range(60):
        now = draw.getrandbits(64)
        for _ in range(8):
            prints.append(now)
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                now ^= 1 << bit
    prints = list(dict.fromkeys(prints))
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    rows = spark.createDataFrame(signed, "fingerprint long").repartition(3)
    found = simhash_groups.connected_components(simhash_groups.links(rows)).collect()
    group = {r.node: r.component for r in found}
    groups = [group.get(p, p) for p, in signed]
    assert [groups.index(g) for g in groups] == components(prints)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = ("one two three four five six seven " * 50).encode()
    whole = simhash_groups.fingerprint(text, 4, 42)
    in_pieces = shingles.word_lists
    monkeypatch.setattr(simhash_groups, "word_lists", lambda t: in_pieces(t, size=9))
    assert simhash_groups.fingerprint(text, 4, 42) == whole == fingerprint(text.decode())


def test_no_documents(texts):
    assert simhash_groups.simhash_groups(texts([])).count() == 0
