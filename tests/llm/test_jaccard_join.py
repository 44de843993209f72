"""The similarity join against comparing all pairs."""

import random
from pathlib import Path

import pytest

from rsvpflow.llm import jaccard_join
from rsvpflow.session import checkpoint_root


def expected(values, words, percent):
    """Set sizes and groups by brute force."""
    split = [(v or "").encode().lower().split() for v in values]
    sets = [{tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    group = list(range(len(values)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def made_up_texts():
    """Made up for the test: random texts, copies with changes, a common passage, very short ones."""
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    values = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) + (" " + passage if i % 3 else "") for i in range(60)]
    base = draw.choices(vocabulary, k=90)
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(len(copy))] = "changed%d" % draw.randrange(1000)
        values.append(" ".join(copy))
    short = "a b c d e f g h i j k"
    return [*values, short, short[:-2], short[:-4], "One\ttwo", "one TWO", "one", "", " \n", None, None, values[0], values[0]]


@pytest.mark.parametrize("few, block", [(40, 500), (3, 7)])
def test_groups_equal_brute_force(texts, monkeypatch, few, block):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    values = made_up_texts()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(texts(values)).collect()}
    assert [found[i] for i in range(len(values))] == expected(values, 4, 85)


def test_no_documents(texts):
    assert jaccard_join.jaccard_groups(texts([])).count() == 0
    only = jaccard_join.jaccard_groups(texts([None])).first()
    assert (only.n_shingles, only.component_id) == (0, 0)


def test_sets_of_documents_without_partners_are_not_stored(spark, texts):
    """Made up for the test: texts of random words, whose sets take more room than the texts."""
    def stored_bytes():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))

    draw = random.Random(5)
    values = [" ".join(str(draw.randrange(10_000)) for _ in range(3000)) for _ in range(100)]
    before = stored_bytes()
    assert jaccard_join.jaccard_groups(texts(values)).where("doc_id = component_id").count() == len(values)
    assert stored_bytes() - before < sum(map(len, values)) / 10


def test_unrelated_texts_that_share_shingles_by_chance_do_not_meet(texts):
    """Made up for the test: texts of so few different words that most four-word runs recur in other texts."""
    draw = random.Random(3)
    docs = texts([" ".join(str(draw.randrange(20)) for _ in range(300)) for _ in range(300)]).select("text")
    index = jaccard_join.entries(docs, 4, jaccard_join.frequency_table(docs, 4), 85)
    shared = index.groupBy("entry").count().where("count > 1")
    assert 100 * shared.count() < index.count()
