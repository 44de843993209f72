import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    extra = docs.selectExpr("*", "doc_id as row", "lang as items")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        extra = stage(spark, extra, folder)
        assert extra.columns == [*docs.columns, "row", "items"]
    kept = {r.doc_id for r in extra.select("doc_id").collect()}
    assert len(kept) > 0.8 * len(texts)
    assert len(kept) == extra.count()


def test_languages_not_learnt_and_gibberish_are_left_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) >= 64").select("doc_id", "text", "lang")
    rows = [(r.doc_id, r.text, None if r.lang == "fr" else r.lang) for r in docs.collect()]
    draw = random.Random(1)  # made up for the test: words with their letters shuffled
    mixed = [(-i, " ".join("".join(draw.sample(w, len(w))) for w in text.split()), None)
             for i, text, lang in rows if lang and i % 5 == 1 and len(text) >= 1000]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows + mixed, docs.schema), data_dir)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}

    def share(some):
        return sum(i in ids for i, *_ in some) / len(some)

    shares = share([r for r in rows if r[2]]), share([r for r in rows if not r[2]]), share(mixed)
    assert shares[0] > 0.97 and shares[1] < 0.1 and shares[2] < 0.2, shares


def test_stages_take_empty_and_null_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for rows in ([], [(None, None, None, None, None)] * 2):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, spark.createDataFrame(rows, schema), folder).count() <= len(rows)


def test_one_document_of_each_group_stays(spark, data_dir):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (7, "something else altogether is said here"),
            (7, "something else altogether is said here"), (8, None), (2, ""), (4, "one more text that stands alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 7, 8]
