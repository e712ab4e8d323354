"""Classifiers by their accuracy on held-out documents, decontamination on built passages."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterdeck.llm import language, quality, tiling, toxicity
from quarterdeck.llm.storage import prepare_texts, read_table


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_quality_of_held_out_documents(spark, source_dir):
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    found = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_quality_that_only_words_tell(spark):
    # Made-up documents that differ in nothing but some of their words.
    rng = random.Random(3)
    spell = lambda kind: [kind + a + b + c for a in "aeiou" for b in "lmnr" for c in "aeiou"]
    shared, of_label = spell("t"), (spell("b"), spell("g"))
    texts = [" ".join(rng.choices(shared, k=60) + rng.choices(of_label[i % 2], k=15)) for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.range(900).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    found = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_toxicity_leaves_ordinary_documents_alone(spark, source_dir):
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    found = toxicity.toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id")
    shares = {r.toxic: r.share for r in found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert shares[1] > 0.6 and shares[0] < 0.1


def test_toxicity_learns_ordinary_words_of_the_whole_alphabet():
    early, late = ([first + a + b + "ition" for a in "aeiou" for b in "bcdfglmnprst"] for first in "az")
    documents = [set(early[i % 30 : i % 30 + 30]) for i in range(2400)] + [set(late[i % 30 : i % 30 + 30]) for i in range(1200)]
    long = [set(early + [f"b{i}" for i in range(500)] + late)] * 40
    for ordinary in (documents, long):
        model = toxicity.CompressionDistance([{"nasty", "words"}] * 40, ordinary)
        known, found = (sum(model.lengths(w)[1] for w in words) for words in (early, late))
        assert found < 1.3 * known


def test_languages_of_held_out_documents(spark, source_dir):
    docs = read_table(spark, source_dir, "documents")
    found = language.languages_of(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_unknown_languages_are_rejected(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.1"), "documents").where(F.col("text").rlike("\\p{L}"))
    stated = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    model = language.fit_languages(stated)
    kept = language.with_language(stated, model, language.rejection_limit(stated, model)).select("doc_id")
    share = {r.lang: r.share for r in docs.join(kept.withColumn("kept", F.lit(1.0)), "doc_id", "left").groupBy("lang").agg(F.avg(F.coalesce("kept", F.lit(0.0))).alias("share")).collect()}
    assert share.pop("de") < 0.5
    assert min(share[x] for x in share if x) > 0.99
    silent = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.fit_languages(silent) is None and language.rejection_limit(silent, None) == 0
    assert language.with_language(silent, None).count() == docs.count()


def test_rejection_limit_follows_all_stated_documents(spark):
    rng = random.Random(6)
    words = {"en": ["the", "weather", "was", "good"], "fi": ["sää", "oli", "hyvä", "tänään"]}
    rows = [(i, " ".join(rng.choices(words["en"] + words["fi"], k=5)), "en" if i % 2 else "fi") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = [(i, " ".join(rng.choices(words[x], k=5)), x) for i, x in enumerate(["en", "fi"] * 50)]
    model = language.fit_languages(spark.createDataFrame(learned, docs.schema))
    scores = [round(model.predict(text)[1], 4) for _, text, _ in rows]
    assert language.rejection_limit(docs, model, lost=0.05) == pytest.approx(0.9 * np.percentile(scores, 5), abs=1e-5)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "".join(random.Random(2).choices("abc é,", k=5000))
    whole = language.features(text)
    for piece in (1, 2, 7, 1000):
        monkeypatch.setattr(language, "PIECE", piece)
        assert (language.features(text) == whole).all()
    size = len(f" {text} ".encode())
    assert whole.sum() == 3 * size - 3


def test_rare_languages_are_learned(spark):
    rows = [(i, "the weather was good and we went out", "en") for i in range(2000)]
    rows += [(5000 + i, "sää oli hyvä ja me menimme ulos", "fi") for i in range(2)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    assert model.languages == ["en", "fi"]
    assert model.predict("hyvä sää")[0] == "fi"


def test_classifiers_accept_odd_rows_and_no_labels(spark, odd_documents):
    labels = spark.createDataFrame([(5, 1, 1), (6, 0, 0), (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    docs = odd_documents.withColumn("lang", F.when(F.col("doc_id") > 5, "en"))
    for known in (labels, labels.where("false")):
        assert quality.quality_scores(docs, known).where("score between 0 and 1").count() == docs.count()
        assert toxicity.toxicity_scores(docs, known).where("score between 0 and 1").count() == docs.count()
    for known in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        found = language.languages_of(known)
        assert found.count() == docs.count()
        assert {r.lang_pred for r in found.where("doc_id <= 4").collect()} == {"und"}


def test_rearranged_benchmark_items_are_leaks(spark):
    first, second = "one two three four five six", "seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([(1, f"{first} {second}"), (2, None), (3, ""), (4, "short item")], "item_id long, text string")
    rows = [(1, f"Intro. {second}! Between, {first}."), (2, f"only {first[:13]}"), (3, None), (4, f"{first} {second}"), (5, "a short item here")]
    found = tiling.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found} == {(1, 1, 1.0, 2), (4, 1, 1.0, 1), (5, 4, 1.0, 1)}


def tiles_by_brute_force(item, text, least=5):
    """Mark the longest match of unmarked words, item first, until none has ``least`` words."""
    marked_item, marked_text, count = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for b in range(len(text)):
            for a in range(len(item)):
                n = 0
                while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n] and a + n not in marked_item and b + n not in marked_text:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best
        if n < least:
            return len(marked_item) / len(item), count
        marked_item |= set(range(-a, n - a))
        marked_text |= set(range(-b, n - b))
        count += 1


@pytest.mark.parametrize("kind", ["int", "string"])
def test_leaks_match_brute_force(spark, kind):
    rng = random.Random(6)
    items = [[f"w{rng.randrange(60)}" for _ in range(rng.randint(8, 30))] for _ in range(12)]
    texts = []
    for _ in range(80):
        item = rng.choice(items)
        cuts = sorted(rng.sample(range(len(item) + 1), 3))
        parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, len(item)])]
        texts.append(sum(rng.sample(parts, rng.randint(1, 4)), [f"w{rng.randrange(60)}" for _ in range(4)]))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    benchmark = benchmark.withColumn("item_id", F.col("item_id").cast(kind))
    found = tiling.find_leaks(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id int, text string"), benchmark)
    assert found.schema["item_id"].dataType == benchmark.schema["item_id"].dataType
    expected = {(i, j): tiles_by_brute_force(item, text)[0] for i, text in enumerate(texts) for j, item in enumerate(items)}
    assert {(r.doc_id, int(r.item_id)): pytest.approx(r.coverage) for r in found.collect()} == {k: v for k, v in expected.items() if v >= 0.5}


def test_short_benchmark_items_leak_only_into_documents_of_little_else(spark):
    benchmark = spark.createDataFrame([(1, "yes"), (2, "New York")], "item_id long, text string")
    rows = [(1, "We said yes to the offer."), (2, "Yes!"), (3, "yes, yes, yes"), (4, "They moved to New York last year."), (5, "In New York")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in tiling.find_leaks(docs, benchmark).collect()} == {(2, 1), (3, 1), (5, 2)}
    assert {r.doc_id for r in tiling.without_leaks(docs, benchmark).collect()} == {1, 4}


def test_no_leaks_without_a_benchmark(spark, odd_documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert tiling.find_leaks(odd_documents, empty).count() == 0
    assert tiling.without_leaks(odd_documents, empty).count() == odd_documents.count()


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    docs = read_table(spark, source, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == columns, name
    assert 0.7 * count < docs.count() < count
    assert corpus_pipeline.encode_texts(spark, docs, source).where("not exact").isEmpty()


def test_texts_reach_python_in_small_batches(spark):
    prepare_texts(spark)
    docs = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    found = [row.size for row in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 5_000_000
