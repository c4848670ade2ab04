"""Phrase mining, source mixing and the conversation trie against plain loops, on made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import collocations, mixing, prefix_trie


def best_phrases(rows, least, percent, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= percent * f[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in within:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


def phrase_texts():
    rng = random.Random(4)
    phrases = ["on the other hand", "état de l'art", "New York", "a a a a", "x\ty", "NUL\0 word", "ςΣ β", "of the"]
    texts = [rng.choice([" ", ". ", "\n", ", "]).join(rng.choice(phrases + ["tea", "the", "York", "hand"]) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    return [(text, rng.choice(["en", "en", "fr", None])) for text in texts] + [(None, "en"), ("", None), (" \t", "xx"), ("common words " * 3000, "en")]


@pytest.mark.parametrize("bucket,held", [(500_000, 1_000_000), (40, 300)])  # small ones deal out hot pairs and collapse often
@pytest.mark.parametrize("least,percent,most", [(5, 100, 2000), (20, 60, 7)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, bucket, held, least, percent, most):
    monkeypatch.setattr(collocations, "BUCKET", bucket)
    monkeypatch.setattr(collocations, "SUFFIXES_HELD", held)
    rows = phrase_texts()
    df = spark.createDataFrame(rows, "text string, lang string").withColumn("words", F.lit("clashing")).withColumn("n", F.lit(1)).repartition(3)
    found = collocations.collocations(df, least, percent, most).collect()
    assert sorted(tuple(row) for row in found) == best_phrases(rows, least, percent, most) and found


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).count() == 0


def fair_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[name] for name in full)
        shared = sum(weight[name] for name in names if name not in full)
        target = {name: most * sizes[name] if name in full else rest * weight[name] / shared for name in names}
        above = {name for name in names if target[name] > most * sizes[name] + 1e-9}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("shard_words,per_chunk", [(10_000_000, 50_000), (700, 5)])
def test_sources_are_mixed_to_their_targets(spark, shard_words, per_chunk):
    rng = random.Random(2)
    rows = [(n, " ".join(["w"] * rng.choice([0, 1, 9, 40, 400])), rng.choice(["a", "a", "a", "a", "b", "B", "é", None])) for n in range(300)]
    rows += [(900, None, "a"), (901, " \t\n", "empty"), (902, "few words here", "z"), (903, "w " * 9000, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clashing"))
    mixed = mixing.mix(df, shard_words=shard_words, per_chunk=per_chunk)
    found = {row["doc_id"]: row for row in mixed.collect()}
    again = {row["doc_id"]: row for row in mixing.mix(df.repartition(5), shard_words=shard_words, per_chunk=per_chunk).collect()}
    assert found == again and len(found) == len(rows)
    sizes, taken, shards = Counter(), Counter(), Counter()
    for doc_id, text, source in rows:
        words = len((text or "").split())
        sizes[source] += words
        uses = np.zeros(words, dtype=int)
        for span in found[doc_id]["spans"]:
            assert span["n_words"] > 0
            uses[span["first_word"]:span["first_word"] + span["n_words"]] += 1
            shards[source, span["shard"]] += span["n_words"]
            taken[source] += span["n_words"]
        assert found[doc_id]["size"] == words and uses.max(initial=0) <= 3 and uses.sum() == sum(s["n_words"] for s in found[doc_id]["spans"])
    targets = fair_targets(sizes, (5, 2, 1), 3)
    for doc_id, _, source in rows:
        assert found[doc_id]["target"] == pytest.approx(targets[source]) and found[doc_id]["source_size"] == sizes[source]
    assert all(abs(taken[source] - targets[source]) < 16 for source in sizes)
    count = -(-sum(sizes.values()) // shard_words)
    assert all(abs(shards[source, k] - targets[source] / count) <= 16 for source in sizes for k in range(count))


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(empty).count() == 0
    assert mixing.mix(spark.createDataFrame([(1, None, None)], empty.schema)).first()["spans"] == []


def trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
        ends[tuple(turns)].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    result, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        result.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], digest))
    return result


@pytest.mark.parametrize("shard,chunk_bits,id_bits", [(100_000, 12, 16), (4, 2, 3)])  # small ones build a spine and cut long conversations
def test_trie_equals_a_plain_one(spark, monkeypatch, shard, chunk_bits, id_bits):
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", chunk_bits)
    monkeypatch.setattr(prefix_trie, "ID_BITS", id_bits)
    rng = random.Random(8)
    conversations = {n: [(rng.choice(["user", ""]), rng.choice(["hi", "", "😀 ok"])) for _ in range(rng.choice([1, 2, 3, 9]))] for n in range(-5, 60)}
    conversations |= {n: [("user", "same"), ("bot", "answer")] * 8 for n in range(100, 130)} | {200: [], 201: []}
    rows = [(name, None if at == 0 else at, role or None, text or None) for name, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clashing"))
    members = spark.createDataFrame([(name,) for name in conversations], "conv_id long")
    assert {tuple(row) for row in prefix_trie.prefix_trie(turns, members, shard).collect()} == trie(conversations)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_parentheses_close_where_subtrees_end():
    rng = random.Random(1)
    parents = np.array([-1, -1] + [rng.randrange(n) for n in range(2, 500)])
    sizes = np.ones(len(parents), dtype=int)
    for n in range(len(parents) - 1, 1, -1):
        sizes[parents[n]] += sizes[n]
    made = prefix_trie.Parentheses(parents)
    assert (made.closes() - made.opens == 2 * sizes - 1).all()
