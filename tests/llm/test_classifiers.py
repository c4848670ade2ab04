"""Classifiers on held-out documents, and on odd texts."""

import math
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import language, quality, toxicity
from tillroll.llm.storage import table


def test_languages(spark, small):
    found = language.identify_documents(spark, small).filter("held_out").join(table(spark, small, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def plain_chance(text: bytes, nodes: set, context: bytes, byte: int) -> float:
    """PPM by its definition: recount what followed ``context``, and escape to the next shorter one."""
    padded = b" " * language.ORDER + text
    followed = Counter(padded[at] for at in range(language.ORDER, len(padded)) if padded[at - len(context):at] == context)
    shorter = (lambda b: plain_chance(text, nodes, context[1:], b)) if context else (lambda b: 1 / 256)
    if context not in nodes or not followed:
        return shorter(byte)
    if byte in followed:
        return followed[byte] / (followed.total() + len(followed))
    return len(followed) / (followed.total() + len(followed)) * shorter(byte) / (1 - sum(map(shorter, followed)))


def test_code_lengths_equal_plain_counting():
    text = b"the tea on the table, then the other tea"
    tree = language.context_tree(pa.array([text.decode()], pa.large_string()))
    padded = b" " * language.ORDER + text
    spans = Counter(padded[at + 1 - size:at + 1] for size in range(1, language.ORDER + 1) for at in range(language.ORDER, len(padded)))
    nodes = {b""} | {span for span, times in spans.items() if times >= 2}
    for context in (b" the", b"xthe", b"n th", b"zzzz", b"    "):
        packed = np.array([int.from_bytes(context + bytes([byte])) for byte in range(256)], dtype=np.uint64)
        bits = language.code_lengths(tree, packed)
        assert math.isclose(np.exp2(-bits).sum(), 1, rel_tol=1e-9)
        for byte in b"the x\xff":
            assert math.isclose(2 ** -bits[byte], plain_chance(text, nodes, context, byte), rel_tol=1e-9)


def test_a_rare_language_is_learned(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    rows = [(n, "the tea is on the table", "en") for n in range(400)] + [(n, "çay masanın üstünde", "tr") for n in range(400, 404)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    found = language.identify_documents(spark, folder, sample_rows=5).collect()
    assert {row["doc_id"] for row in found if row["lang_pred"] == "tr"} == set(range(400, 404))


def test_no_language_without_labels(spark, scratch):
    for rows in ([(1, "the tea", None), (2, None, None)], []):
        folder = tempfile.mkdtemp(dir=scratch)
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
        found = language.identify_documents(spark, folder).collect()
        assert [(row["lang_pred"], row["score"]) for row in found] == [("und", 0)] * len(rows)


def test_odd_texts_have_defined_scores(spark):
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 -"), (3, "日本"), (4, "x" * 9000)], "doc_id long, text string")
    sample = spark.createDataFrame([(1, "the tea", "en", 0.1), (2, "der tee", "de", 0.2)], "doc_id long, text string, label string, draw double")
    named = {row["doc_id"]: row["lang_pred"] for row in language.identify(odd, *language.fit_languages(sample)).collect()}
    assert [named[n] for n in range(3)] == ["und"] * 3 and named[3] != "und" and named[4] in ("de", "en")
    weights = quality.fit_quality(sample.withColumn("label", (F.col("label") == "en").cast("int")))
    assert all(0 <= row["score"] <= 1 for row in quality.score_quality(odd, weights).collect())
    assert toxicity.describe(odd, toxicity._hashed("tea")).count() == 5


def test_toxicity_learns_from_few_labels_or_none(spark, scratch):
    for rows in ([], [(n, n % 2) for n in range(1, 3)], [(n, n % 2) for n in range(40)]):
        folder = tempfile.mkdtemp(dir=scratch)
        spark.createDataFrame([(n, "you fool" if n % 2 else "the tea") for n in range(40)], "doc_id long, text string").write.parquet(
            f"{folder}/documents.parquet")
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        scores = [row["score"] for row in toxicity.score_document_toxicity(spark, folder).collect()]
        assert len(scores) == 40 and all(0 <= score <= 1 for score in scores)
        assert rows or set(scores) == {0.5}


def test_quality_and_toxicity(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = table(spark, folder, "labels")
    good = quality.score_document_quality(spark, folder).join(labels, "doc_id").filter("held_out")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    toxic = toxicity.score_document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.85
