"""Turn raw documents into token ids: one language check, one deduplication, and so on, each stage a Spark job.

Every stage takes the session, the documents that its predecessor kept and the folder of
the other tables.  All but the last return documents with the columns they were given.
Rows with a null id or text pass through a stage unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm import bpe_codec, decontaminate, jaccard_join, jobs, language_id, surrogates
from rsvpflow.llm.components import stored
from rsvpflow.llm.marks import mark_rows
from rsvpflow.session import new_work_dir
from rsvpflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts without letters, null ones and longer ones in no language that the labelled documents teach."""
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify(docs, profiles, docs.columns)
    clear = language_id.is_clear(docs, profiles, F.length("row.text"))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & clear
    return found.where(known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the least id out of each group linked by 80 percent of common five-word shingles.

    Of rows equal in id and text one stays.  Documents without words are only such copies of each other.
    Only texts that may have to go are shuffled; all others stay where they are.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    key = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("hash")).alias("key")
    keyed = docs.select(whole, key, "text")
    groups = jaccard_join.jaccard_groups(keyed, words=5, percent=80, id_col="key")
    by_key = groups.groupBy("key").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    doubtful = stored(by_key.where((F.col("key") != F.col("first")) | (F.col("rows") > 1)), "doubtful")
    marked = mark_rows(keyed.select("row", "key"), F.xxhash64("key"), doubtful.select(F.xxhash64("key")))
    others = doubtful.where(F.col("key") != F.col("first")).select("key")
    settled = marked.where("marked").join(others, "key", "left_anti").dropDuplicates(["key"])
    return marked.where(~F.col("marked")).select("row.*").union(settled.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    found = decontaminate.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") == 0).select("row.*")


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets; n_chars follows the new text."""
    others = [c for c in docs.columns if c != "text"]
    done = surrogates.replace_private_data(docs, jobs.surrogate_key(spark), others)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return done.select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: doc_id, ids."""
    return bpe_codec.encode_texts(docs, jobs.tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
