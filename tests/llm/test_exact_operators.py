"""Operators with exact results against brute force or a round trip, on made-up texts."""

import base64
import hashlib
import os
import random
import re
import tempfile
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import block_naming, capture_archives, decontamination, differencing, hashing, packing, shingle_join, token_files

ODD = [None, "", " \t\n", "a", "A", "a a", "É é", "é É", "Tea for two", "tea FOR two", "x" * 5000, "tea for two "]


def docs(spark, texts):
    rows = [(n, text, n, "clashing") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, name long, id string").withColumn("source", F.lit(None).cast("string"))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def near_copies(seed=1):
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(rng.choice([5, 20, 60, 200]))]
        for _ in range(8):
            changed = list(base)
            for _ in range(rng.randrange(1 + len(base) // 20)):
                changed[rng.randrange(len(changed))] = "new" + str(rng.randrange(99))
            texts.append(" ".join(changed))
    return texts


def test_hashing_words_takes_little_memory(monkeypatch):
    monkeypatch.setattr(hashing, "_powers", [])
    texts = pa.array(["some words of a text " * 100] * 2000)
    tracemalloc.start()
    try:
        count = sum(len(hashing.words(content, bounds)[0]) for _, content, bounds in hashing.slices(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == 2000 * 500
    assert peak < 40 << 20


@pytest.mark.parametrize("block_chars", [3, 32768])
def test_equal_texts(spark, block_chars):
    texts = ODD + ["abcdefgh", "abcdefgi", "ABCdefgh"]
    rounds = block_naming.name_texts(docs(spark, texts), block_chars=block_chars).collect()
    names = {row["doc_id"]: (row["rounds"], row["name"]) for row in rounds}
    assert all((names[a] == names[b]) == (lower(texts[a]) == lower(texts[b])) for a, b in combinations(range(len(texts)), 2))
    assert all(row["text_sha256"] == hashlib.sha256(lower(texts[row["doc_id"]]).encode()).hexdigest() for row in rounds)


def test_largest_id_is_kept(spark):
    kept = {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in block_naming.exact_groups(docs(spark, ODD)).collect()}
    assert kept[8] == (9, 2, False) and kept[9] == (9, 2, True) and kept[0] == (1, 2, False) and kept[6] == (6, 1, True)
    assert block_naming.exact_groups(docs(spark, [])).count() == 0


@pytest.mark.parametrize("size,percent", [(4, 85), (2, 60)])
def test_similar_groups_equal_brute_force(spark, size, percent):
    texts = ODD + near_copies()
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(text)) for text in texts]
    sets = [{tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for w in words]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in
             shingle_join.similar_groups(docs(spark, texts), size, percent).collect()}
    assert found == {n: (len(sets[n]), component[n]) for n in range(len(texts))}


def test_linked_sets_share_two_signatures():
    rng = np.random.default_rng(5)
    for _ in range(400):
        size = int(rng.integers(7, 400))
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        changed = a[rng.permutation(len(a))[int(0.07 * len(a)):]]
        b = np.unique(np.r_[changed, rng.integers(0, 2**63, int(0.07 * len(a)), dtype=np.uint64)])
        both = len(np.intersect1d(a, b))
        if len(a) != both and 100 * both >= 85 * (len(a) + len(b) - both):
            assert len(np.intersect1d(shingle_join.signatures(a, 85), shingle_join.signatures(b, 85))) >= 2
        assert shingle_join.least_differences(shingle_join.parity(a), shingle_join.parity(b)) <= len(a) + len(b) - 2 * both


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_sets_just_at_the_threshold_share_two_signatures(percent):
    rng = np.random.default_rng(percent)
    new = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    for size in [4, 7, 10, *range(20, 1100, 9)]:
        both, apart = new(size), new(size * (100 - percent) // percent)
        cut = int(rng.integers(0, len(apart) + 1))
        a, b = np.sort(np.r_[both, apart[:cut]]), np.sort(np.r_[both, apart[cut:]])
        if len(apart):
            assert len(np.intersect1d(shingle_join.signatures(a, percent), shingle_join.signatures(b, percent))) >= 2


def test_benchmark_passages(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [[word() for _ in range(n)] for n in (12, 30, 30)] + [["too", "short"]]
    noise = [word() for _ in range(60)]
    edited = items[1][:14] + ["other"] + items[1][15:]
    texts = [" ".join(x) for x in (noise[:20] + items[0] + noise[20:], items[1], noise + edited, noise, items[2][:15] + noise, items[3])]
    texts[1] = texts[1].upper()
    table = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_passages(docs(spark, texts + ODD), table, 0.6).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 1)}
    assert found[0, 0]["first_word"] == 20 and found[0, 0]["similarity"] == 1 and abs(found[2, 1]["similarity"] - 21 / 31) < 1e-9


def test_benchmark_passage_with_a_repeated_phrase(spark):
    item = [f"w{n}" for n in range(60)]
    item[40:48] = item[10:18]
    once = [*item[:43], "other", *item[44:]]  # the phrase is left in one place only
    for known, text in ((item, once), (once, item)):
        table = spark.createDataFrame([(1, " ".join(known))], "item_id long, text string")
        found = decontamination.find_passages(docs(spark, [" ".join(text)]), table).collect()
        assert [(row["doc_id"], row["item_id"]) for row in found] == [(0, 1)] and abs(found[0]["similarity"] - 51 / 61) < 1e-9


def test_archives_round_trip(spark, scratch):
    payloads = [None, "", "one\r\n\r\nWARC/1.1\r\n", "two", "two", "Ünï", "one\r\n\r\nWARC/1.1\r\n", "two"]
    rows = [(n, None if n == 3 else f"http://b{n % 3}.example/\r\n{n}", text) for n, text in enumerate(payloads)]
    captures = spark.createDataFrame(rows, "record_id long, url string, payload string").withColumn("captured_at", F.timestamp_seconds("record_id"))
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "archives")
    capture_archives.write_archives(captures, path, archive_bytes=10)
    index = capture_archives.merge_index(capture_archives.read_archives(spark, path).cache(), per_range=3).orderBy("range", "position").collect()
    keys = [(row["url_key"], row["captured_at"], row["record_id"]) for row in index]
    assert keys == sorted(keys) and len(keys) == len(payloads)
    for row in index:
        data = (payloads[row["record_id"]] or "").encode()
        first = min(n for n, text in enumerate(payloads) if (text or "").encode() == data)
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["refers_to"] == (None if first == row["record_id"] else first)


def test_pages_may_have_any_id(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    ids = [-(2**63), -1, 0, 10**13, 2**63 - 1]
    spark.createDataFrame([(n, f"http://a.example/{n}", "same") for n in ids], "page_id long, url string, html string").write.parquet(
        f"{folder}/pages.parquet")
    found = {row["page_id"]: row["refers_to"] for row in capture_archives.archive_pages(spark, folder).collect()}
    assert found == {n: None if n == ids[0] else ids[0] for n in ids}


def test_no_pages_and_no_tokens(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    assert capture_archives.archive_pages(spark, folder).count() == 0
    assert token_files.encode_documents(spark, folder).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for count in range(7):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randrange(6))) for _ in range(count)]
        assert list(capture_archives.merge_runs(runs)) == sorted(sum(runs, []))


def test_shards_are_even_and_keep_copies_together(spark):
    texts = ODD + [f"text {n % 150} " * (1 + n % 7) for n in range(300)]
    rows = differencing.shard_texts(docs(spark, texts), 5).toPandas()
    totals = rows.groupby("shard")["size"].sum().sort_values().tolist()
    # one text is larger than an even share, so its shard stays above the others
    assert len(rows) == len(texts) and totals[-2] - totals[0] < 200
    assert (rows.assign(text=[texts[n] or "" for n in rows["doc_id"]]).groupby("text")["shard"].nunique() == 1).all()
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in rows.groupby("shard"))


def test_packing_fills_sequences_without_conflicts(spark):
    texts = ODD + near_copies() + ["word " * 130] * 3
    rows = packing.pack(docs(spark, texts).withColumn("source", F.lit("one")), capacity=50, per_source=2).toPandas()
    assert rows.groupby("doc_id")["n_words"].sum().to_dict() == {n: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for n, text in enumerate(texts)}
    for _, part in rows.sort_values(["offset", "n_words"]).groupby("sequence"):
        assert part["n_words"].sum() <= 50 and len(part) <= 2
        assert list(part["offset"]) == list(np.r_[0, part["n_words"].cumsum()[:-1]])


def test_near_copies_are_packed_apart(spark, scratch):
    base = [f"w{n}" for n in range(60)]
    texts = [" ".join(base), " ".join([*base[:59], "end"]), "another text of some words", "\t", "\t"]
    folder = tempfile.mkdtemp(dir=scratch)
    docs(spark, texts).write.parquet(f"{folder}/documents.parquet")
    sequence = {row["doc_id"]: row["sequence"] for row in packing.pack_documents(spark, folder).collect()}
    assert len(sequence) == 5 and sequence[0] != sequence[1] and sequence[3] != sequence[4] and len(set(sequence.values())) == 2


def test_codes_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(1, int), np.zeros(300, int), rng.integers(0, 9, 128), np.minimum(rng.zipf(1.3, 70_000), 40_000)):
        lengths = token_files.code_lengths(np.bincount(ids))
        assert lengths.max() <= token_files.LONGEST and (len(set(ids.tolist())) < 2 or sum(0.5 ** lengths[lengths > 0]) == 1)
        payload, sections = token_files.pack_bits(ids, token_files.canonical_codes(lengths), lengths)
        assert (token_files.unpack_bits(payload, sections, len(ids), *token_files.decoding_table(lengths)) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's ΣΑΣ, İstanbul!! <|endoftext|> a\tb 3.5", *near_copies()]
    # capitals that compose with their mark in lower case only, and one that always does
    texts += [f"Tea {word} {word.lower()} {word}s, TWO" for word in ("J\u030c", "H\u0331", "T\u0308", "\u03aa\u0301", "E\u0301")]
    folder = os.path.join(tempfile.mkdtemp(dir=scratch), "tokens")
    token_files.write_files(token_files.tokenize(docs(spark, texts).select(F.col("doc_id").alias("id"), "text"), path, 1).cache(), folder)
    start, plain = 0, Tokenizer.from_file(path)
    for row in token_files.read_files(spark.newSession(), folder).orderBy("id").collect():
        ids = np.array([*plain.encode(texts[row["id"]] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert row["start"] == start and zlib.crc32(row["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)
