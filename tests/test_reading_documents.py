"""Reading images with readers made up for the test: retries, failures, and going on after a lost worker."""

import os
import tempfile

import pytest

from tillroll.operators import documents as D


def images(spark, contents):
    return spark.createDataFrame([(n, content, "image/png") for n, content in enumerate(contents)],
                                 "doc_id bigint, content binary, media_type string").coalesce(1)


def counting_reader(folder, dies_on=None):
    """Answers in capitals and notes each call; its process ends at the first sight of ``dies_on``."""
    def read(content, media_type):
        text, log = content.decode(), f"{folder}/calls"
        seen = os.path.exists(log) and text in open(log).read().split()
        with open(log, "a") as calls:
            calls.write(text + "\n")
        if text == dies_on and not seen:
            os._exit(1)
        if text == "torn":
            raise ValueError("unreadable image")
        if text == "busy" and not seen:
            raise RuntimeError("Error code: 529")
        return text.upper()
    return read


def calls(folder):
    with open(f"{folder}/calls") as log:
        return log.read().split()


def results(df):
    return {row["doc_id"]: (row["attempts"], row["reply"], row["error"]) for row in df.collect()}


def test_overload_is_retried_and_other_failures_are_not(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    found = D.extract_documents(images(spark, [b"one", b"busy", b"torn", None]), counting_reader(folder), waits=())
    assert results(found) == {0: (1, "ONE", None), 1: (2, "BUSY", None), 2: (1, None, "unreadable image"), 3: (0, None, "no content")}


def test_a_second_start_reads_only_what_is_left(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    docs = images(spark, [b"one", b"two", b"torn", b"last", b"one"])
    found = D.extract_documents(docs, counting_reader(folder, dies_on="last"), waits=(), saved=f"file:{folder}/replies")
    with pytest.raises(Exception, match="(?i)python worker exited|crashed"):
        found.collect()
    assert calls(folder) == ["one", "two", "torn", "last"]
    expected = {0: (1, "ONE", None), 1: (1, "TWO", None), 2: (1, None, "unreadable image"), 3: (1, "LAST", None), 4: (1, "ONE", None)}
    assert results(found) == expected
    assert calls(folder)[4:] == ["torn", "last"]
    assert results(found) == expected
    assert calls(folder)[6:] == ["torn"]
