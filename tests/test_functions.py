from pyspark.sql import functions as F

from rsvpflow.functions import equals_flag, name_initials, response_flags


def test_flag_is_one_only_for_its_exact_word(spark):
    df = spark.createDataFrame([("yes",), ("no",), (None,), ("YES",), (" yes",), ("waitlist",)],
                               "r string")
    out = df.select(equals_flag("r", "yes").alias("f"))
    assert [r.f for r in out.collect()] == [1, 0, 0, 0, 0, 0]
    assert out.schema["f"].nullable is False


def test_no_flag_for_no(spark):
    df = spark.createDataFrame([("no",), ("yes",), ("No",)], "r string")
    assert [r.f for r in df.select(equals_flag("r", "no").alias("f")).collect()] == [1, 0, 0]


def test_response_flags_replace_the_answer(spark):
    df = spark.createDataFrame([("yes",), ("yes",), ("no",)], "response string")
    out = response_flags(df)
    assert out.columns == ["yes", "no"]
    assert [tuple(r) for r in out.collect()] == [(1, 0), (1, 0), (0, 1)]


def test_name_initials(spark):
    names = ["Ann  Lee", "John Ronald Reuel Tolkien", "", "   ", None, "  édouard  x ",
             "a\tb c", "\U0001F600 smile", "solo"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.i for r in df.select(name_initials("n").alias("i")).collect()]
    assert got == ["AL", "JRR", "", "", None, "éx", "ac", "\U0001F600s", "s"]


def test_first_initial_only_first_word(spark):
    df = spark.createDataFrame([("Bo Diddley",)], "n string")
    assert df.select(name_initials(F.col("n"), 1).alias("i")).first().i == "B"


def test_initials_match_a_plain_fold_on_landed_names(spark, data_dir):
    from rsvpflow.plans.batch import name_initials_job

    def initials(name):
        if name is None:
            return None
        return "".join(w[0] for w in [p for p in name.strip().split(" ") if p][:3])

    rows = name_initials_job(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r.initials == initials(r.member_name) for r in rows)
