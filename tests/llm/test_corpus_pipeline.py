"""The corpus pipeline on small made-up tables."""

import tempfile

import corpus_pipeline


def packed(spark, scratch, rows):
    """Ids and word counts of what the pipeline keeps of ``rows`` (doc_id, text, lang), in order."""
    folder = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame([(*row, None) for row in rows], "doc_id long, text string, lang string, source string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "no document holds any of this")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    return sorted(((row["doc_id"], row["n_words"]) for row in found), key=str)


def text(name, words):
    return " ".join(f"{name}{'abcdefghij'[n % 10]}{n}" for n in range(words))


def test_rows_that_share_an_id_or_have_none(spark, scratch):
    rows = [(1, text("tea", 20)), (1, text("tea", 20)),  # a repeated row
            (2, text("cup", 31)), (2, text("pot", 32)), (3, text("pot", 32)),  # one of two texts under an id has a copy
            (None, text("jug", 43)), (None, text("jug", 43)), (None, text("jug", 42) + " end")]
    found = packed(spark, scratch, [(*row, "en") for row in rows])
    assert sorted(words for _, words in found) == [20, 31, 32, 43]
    assert (1, 20) in found and (2, 31) in found and (None, 43) in found


def test_documents_without_a_labelled_language(spark, scratch):
    rows = [(1, text("tea", 20), None), (2, "日本", None), (3, "12 -", None), (4, None, None)]
    assert packed(spark, scratch, rows) == [(1, 20), (2, 1)]
    assert packed(spark, scratch, []) == []
