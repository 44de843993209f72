"""The operators applied, with their usual settings, to the tables documents, pages and benchmark of a folder."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm import (
    bpe_codec, decontaminate, jaccard_join, language_id, main_text, quality, ranked_search, simhash_groups, surrogates,
    token_counts, token_files, url_rules, vector_codes)
from rsvpflow.llm.components import stored
from rsvpflow.session import new_work_dir
from rsvpflow.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a 512-token context."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents as ORC in id order; report each one's place and checksum from the files."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return token_files.token_offsets(spark, path)


def bpe_round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to ids and decode them again; digests of both show that nothing was lost."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = bpe_codec.encode_texts(read_table(spark, sf_dir, "documents"), ranks)
    return bpe_codec.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def main_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, sf_dir, "pages"))


#: Which sites to leave out, and what to keep of them or to leave out of others.
URL_RULES = {
    "net/": url_rules.BLOCK,
    "example.net/en/": url_rules.ALLOW,
    "example.com/de/": url_rules.BLOCK,
    "org/fr/": url_rules.ALLOW,
}


def url_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL by URL_RULES."""
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def language_id_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones; held_out marks the last quarter."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), profiles, ["doc_id", "held_out"])
    return found.select("row.*", "lang_pred", "score")


def benchmark_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items every document contains."""
    found = decontaminate.find_items(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), ["doc_id"])
    return found.select("row.*", (F.size("items") > 0).alias("contaminated"), "items")


def surrogate_key(spark: SparkSession) -> bytes:
    """The key in the setting spark.rsvpflow.surrogateKey; without it, every run draws its own."""
    return (spark.conf.get("spark.rsvpflow.surrogateKey", None) or secrets.token_hex(32)).encode()


def private_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets."""
    docs = read_table(spark, sf_dir, "documents")
    done = surrogates.replace_private_data(docs, surrogate_key(spark), ["doc_id"])
    return done.select("row.*", "text", "n_replaced")


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and whether its perplexity keeps it."""
    path = new_work_dir(spark, "quality")
    docs = read_table(spark, sf_dir, "documents")
    quality.measure(docs, ["doc_id", "lang"]).write.parquet(path)  # bands need all measures before any verdict
    judged = quality.judge(spark.read.parquet(path).select("row.*", "*"), "lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "log_perplexity")


def jaccard_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return jaccard_join.jaccard_groups(read_table(spark, sf_dir, "documents"))


def vector_codes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = read_table(spark, sf_dir, "embeddings")
    codebooks = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(vector_codes.encode_vectors(vectors, codebooks, ["vec_id", "label"]).select("row.*", "code", "error"), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def simhash_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash_groups.simhash_groups(read_table(spark, sf_dir, "documents"))


def ranked_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that share the most weighted terms with each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
