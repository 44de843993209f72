"""Token counts, ids and files against the tokenizer libraries."""

import random
import zlib
from array import array

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from rsvpflow.llm import bpe_codec, token_counts, token_files
from rsvpflow.llm.bpe_splits import PIECES

LETTERS = "aabbc  \n\t\r'sdtlé ß漢字🙂12٣.,;!-_ \x1c\x85 ́İ"


@pytest.fixture(scope="module")
def odd_texts():
    """Made up for the test: random strings, runs, special tokens, and nothing."""
    draw = random.Random(5)
    made = ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, 50))) for _ in range(300)]
    return [*made, "a" * 777, "ab" * 300, "the" * 3000, "x<|endoftext|> y<|endoftext|>", " ", "\n\n a", "   b", "", None, "same", "same"]


def test_counts_match_the_library(texts, odd_texts, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in token_counts.count_tokens(texts(odd_texts), path, limit=20).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].over_limit, rows[i].n_bytes) == (n, n > 20, len((text or "").encode()))


def test_ids_match_the_library_and_decode(texts, odd_texts, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = bpe_codec.BpeCodec(f.read()).ranks
    library = tiktoken.Encoding("test", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe_codec.encode_texts(texts(odd_texts), path)
    for r in bpe_codec.decode_ids(encoded, path).collect():
        text = odd_texts[r.doc_id] or ""
        assert list(array("I", bytes(r.ids))) == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_most_words_of_several_tokens_are_joined_from_halves(data_dir, vocabularies, monkeypatch):
    with open(f"{vocabularies}/byte_bpe_50k.tiktoken", "rb") as f:
        codec = bpe_codec.BpeCodec(f.read())
    words = {w for t in pq.read_table(f"{data_dir}/sf0.001/documents.parquet")["text"].to_pylist() for w in (t or "").split()}
    several = [w for w in sorted(words) if len(codec.encode(w)) > 4 and len(PIECES.findall(w)) == 1]
    joined = []
    join = codec.join
    monkeypatch.setattr(codec, "join", lambda a, b: joined.append(a) or join(a, b))
    from_halves = 0
    for word in several:
        joined.clear()
        codec.encode_piece(word)
        from_halves += bool(joined)
    assert from_halves > 0.8 * len(several) > 100


def test_halves_that_recur_are_joined_once(vocabularies, monkeypatch):
    with open(f"{vocabularies}/byte_bpe_50k.tiktoken", "rb") as f:
        codec = bpe_codec.BpeCodec(f.read())
    joined = []
    join = codec.join
    monkeypatch.setattr(codec, "join", lambda a, b: joined.append(b"".join(a + b)) or join(a, b))
    for end in (b"vwxqzjkp", b"pkjzqxwv", b"qqxxzzkk"):  # made-up words that begin alike
        codec.reduce(b"zxqjkvwp" + end)
    assert joined.count(b"zxqjkvwp") == 1 and len(joined) == 7


def test_files_hold_the_ids_in_document_order(spark, texts, odd_texts, vocabularies, tmp_path):
    path = f"{vocabularies}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    shuffled = texts(odd_texts).repartition(3, "text")
    token_files.write_token_files(shuffled, path, f"{tmp_path}/ids")
    found = {r.doc_id: r for r in token_files.token_offsets(spark, f"{tmp_path}/ids").collect()}
    start = 0
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i][1:] == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


def test_empty_tables(texts, vocabularies):
    assert token_counts.count_tokens(texts([]), f"{vocabularies}/byte_bpe_50k.json").count() == 0
    assert bpe_codec.encode_texts(texts([]), f"{vocabularies}/byte_bpe_50k.tiktoken").count() == 0
