"""URL rules, text grades and the corpus pipeline, on made-up rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from growlake.llm import quality, urls

RULES = [("net", "/", "block"), ("shop.net", "/en/", "allow"), ("shop.net", "/en/", "block"), ("org", "", "block"), ("a.org", "/x", "allow")]


def test_longest_rule_decides(spark):
    pages = [
        (1, "HTTP://B.Shop.NET/en/x?y"), (2, "http://shop.net"), (3, "x"), (4, None), (5, "http://net/"), (6, "a://b.a.org/xy/?"),
        (7, "http://aa.org"), (7, "http://aa.org"), (8, ""), (9, "http://planet/"), (10, "http://net#/"),
    ]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id int, url string, host string")
    found = urls.judge_urls(table, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert sorted((row.page_id, row.rule, row.verdict) for row in found.collect() if row.rule) == [
        (1, "shop.net/en/", "block"), (5, "net/", "block"), (6, "a.org/x", "allow"), (7, "org", "block"), (7, "org", "block"),
    ]
    assert found.count() == len(pages) and found.where("rule is null and verdict <> 'allow'").count() == 0
    assert {(row.page_id, row.host, row.path) for row in found.collect()} >= {(1, "b.shop.net", "/en/x"), (4, "", ""), (10, "net", "")}


def graded_texts(count, seed):
    """Made-up documents: plain words, shouted ones, and plain ones with an insult."""
    chance = random.Random(seed)
    for i in range(count):
        text = ["".join(chance.choice("aeiounrst") for _ in range(chance.randint(2, 7))) for _ in range(chance.randint(20, 120))]
        grade = chance.choice([0, 1, 2, 2])
        if grade == 1:
            text = [word.upper() + "!!" for word in text]
        if grade == 0:
            text[chance.randrange(len(text))] = "blockhead"
        yield i, " ".join(text), grade


def test_grades_hold_on_other_documents(spark):
    known = spark.createDataFrame(list(graded_texts(900, 1)), "doc_id long, text string, grade int")
    model = quality.train_grades(known, known.select("doc_id", "grade").unionByName(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, grade int")))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    other = spark.createDataFrame([*graded_texts(300, 2), (900, None, 3), (901, "", 3)], "doc_id long, text string, grade int")
    found = other.select("grade", quality.graded(F.col("text"), model).alias("f")).select("grade", "f.*").collect()
    right = [(row.top_probability >= 0.5) == (row.grade == 2) for row in found if row.grade < 3]
    assert len(found) == 302 and sum(right) / len(right) > 0.93


def test_no_ratings_give_one_grade(spark):
    none = spark.createDataFrame([], "doc_id long, text string, grade int")
    assert quality.train_grades(none, none).tails("any text").tolist() == [0.5]


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.staged(stage(spark, docs, odd), "stage")
        assert kept.dtypes == docs.dtypes and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.count()
