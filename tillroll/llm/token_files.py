"""Token ids in compact files, with canonical length-limited Huffman codes.

Documents are tokenized in ascending id order. Ids are counted over the whole corpus,
and the counts give one set of code lengths, from which writer and reader derive the
same canonical codes. A file holds blocks that are decoded on their own: a block names
its documents and their token counts, and lists the bit offset of every 128th token, so
its sections are decoded side by side from one lookup table. The code lengths lie beside
the blocks, so a folder of token files can be read without anything else.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tillroll.llm.storage import stored, table
from tillroll.session import store_root

ID = "<u2"
LONGEST = 20
SECTION = 128
BLOCK_TOKENS = 1 << 19
CACHED_WORDS = 1_500_000
COMBINING = re.compile("[\u0300-\u036f]")  # all marks that compose with letters that have a case


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for; ``new`` lists them."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Token ids of texts, word by word, for tokenizers that never join text across a space.

    Words repeat far more often than texts, so each word is tokenized once and its ids are
    kept, for up to ``CACHED_WORDS`` words. Words of Latin letters need no normalising but
    lower case, so the tokenizer's model takes them directly.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.start, self.size = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 20, dtype=ID), 0

    def _add(self, numbers: list[int], sizes: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ``ids`` of the words ``numbers``, which have ``sizes`` ids each."""
        if self.used + len(ids) > len(self.ids):
            self.ids = np.r_[self.ids, np.zeros(len(self.ids) + len(ids), dtype=ID)]
        self.ids[self.used:self.used + len(ids)] = ids
        self.size[numbers] = sizes
        self.start[numbers] = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.size[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.start[numbers] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def _learn(self) -> None:
        """Tokenize the words numbered since the last call."""
        numbers, new = self.numbers, self.numbers.new
        plain, marked, others = [], [], []
        for word in new:  # grows by the plain forms of its words
            lower = word.lower()
            stem = lower.rstrip(string.punctuation)
            if not stem.isalpha() or not stem.isascii() and max(stem) > "\u024f":
                others.append(word)
            elif stem == word:
                plain.append(word)
            else:
                marked.append((numbers[word], numbers[stem], numbers[lower[len(stem):]]))
        for name in ("start", "size"):
            setattr(self, name, np.pad(getattr(self, name), (0, len(numbers) - len(self.size if name == "size" else self.start))))
        if plain:
            ids = np.array(self.letters.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            self._add([numbers[word] for word in plain], np.diff(ends, prepend=0), ids)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self._add([numbers[word] for word in others], np.array([len(ids) for ids in found], dtype=np.int64),
                  np.array([number for ids in found for number in ids], dtype=np.int64))
        if marked:
            whole, stems, marks = np.array(marked).T
            self._add(whole, self.size[stems] + self.size[marks], self._ids_of(np.stack([stems, marks], axis=1).reshape(-1)))
        new.clear()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        number, words = self.numbers.__getitem__, []
        for text in texts:
            # lower case first, unless that could make a special token, a letter that lower-cases by context
            # or one that composes with its mark in lower case only
            if not any(mark in text for mark in ("<|", "Σ", "İ")) and (text.isascii() or not COMBINING.search(text)):
                text = text.lower()
            split = text.replace("\n", " ").split(" ")
            words.append(np.fromiter(map(number, split), dtype=np.int64, count=len(split)))
        if self.numbers.new:
            self._learn()
        return [self._ids_of(numbers) for numbers in words]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _in_runs(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about ``most`` units each."""
    row = 0
    while row < len(bounds) - 1:
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield row, last
        row = last


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every text of ``docs`` (id, text), followed by ``end_id``, in ascending id order.

    Columns: ``part``, which grows with the ids, ``before``, the number of tokens before the
    document within its part, ``id``, ``n_tokens``, and ``ids`` as little-endian integers of
    16 bits, so a vocabulary may have 65,536 ids. A null text is empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer)
        if max(len(words.ends_word) - 1, end_id) >= 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        before = 0
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for row, last in _in_runs(np.r_[0, np.cumsum([len(text) for text in texts])], 1 << 20):
                ids = [np.append(some, end_id).astype(ID) for some in words.encode(texts[row:last])]
                sizes = np.array([len(some) for some in ids])
                ends = before + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(row, last - row), pa.array(np.r_[before, ends[:-1]]),
                     batch.column("id").slice(row, last - row), pa.array(sizes), pa.array([some.tobytes() for some in ids], pa.binary())],
                    ["part", "before", "id", "n_tokens", "ids"])
                before = int(ends[-1])

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id").select(F.spark_partition_id().alias("part"), "id", "text")
    return ordered.mapInArrow(encode, f"part int, before long, id {docs.schema['id'].dataType.simpleString()}, n_tokens long, ids binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = items = counts[order].astype(np.int64)
    is_leaf = [np.ones(len(leaves), dtype=bool)]
    for _ in range(longest - 1):
        even = len(items) // 2 * 2
        both = np.concatenate([leaves, items[0:even:2] + items[1:even:2]])
        merged = np.argsort(both, kind="stable")
        items = both[merged]
        is_leaf.append(merged < len(leaves))
    take = 2 * len(leaves) - 2
    for level in reversed(is_leaf):
        own = int(level[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: shorter codes first, then smaller ids."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    steps = np.uint64(1) << (LONGEST - lengths[order]).astype(np.uint64)
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order]).astype(np.uint64)
    return codes


def pack_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as one bit string, and the bit offset of every ``SECTION``-th id."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    at = ends - sizes
    value = codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
    # codes are shorter than 32 bits, so some code starts in each 32-bit word and ends in it or the next one
    first = np.flatnonzero(np.diff(at >> 5, prepend=-1))
    packed = np.zeros(len(first) + 2, dtype=np.uint64)
    packed[:-2] += np.add.reduceat(value >> np.uint64(32), first)
    packed[1:-1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return packed.astype(">u4").tobytes(), at[::SECTION]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LONGEST`` bits: the id whose code it starts with, and that code's length."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    repeats = 1 << (LONGEST - lengths[order])
    return np.repeat(order, repeats).astype(np.uint32), np.repeat(lengths[order], repeats).astype(np.int64)


def unpack_bits(payload: bytes, sections: np.ndarray, count: int, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a bit string; all sections advance by one id at a time."""
    content = np.frombuffer(payload, dtype=np.uint8).astype(np.uint32)
    window = content[:-3] << 24 | content[1:-2] << 16 | content[2:-1] << 8 | content[3:]
    at = np.asarray(sections, dtype=np.int64).copy()
    ids = np.zeros((SECTION, len(at)), dtype=np.uint32)
    for step in range(min(SECTION, count)):
        if step == count - (len(at) - 1) * SECTION:  # the last section may be shorter
            at = at[:-1]
        bits = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)
        ids[step, :len(at)] = symbols[bits]
        at += sizes[bits]
    return ids.T.reshape(-1)[:count]


def write_files(tokens: DataFrame, folder: str) -> None:
    """Write ``tokens``, as ``tokenize`` gives them, to the new ``folder``: their ``blocks`` and ``code_lengths``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=ID))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "count"])

    sizes = tokens.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("size")).orderBy("part").toPandas()
    start_of = dict(zip(sizes["part"].tolist(), (sizes["size"].cumsum() - sizes["size"]).tolist(), strict=True))
    counts = tokens.select("ids").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")).toPandas()
    totals = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 0, dtype=np.int64)
    totals[counts["token"]] = counts["count"]
    lengths = code_lengths(totals)
    codes = canonical_codes(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, sizes = batch.column("ids").to_pylist(), batch.column("n_tokens").to_numpy()
            for row, end in _in_runs(np.r_[0, np.cumsum(sizes)], BLOCK_TOKENS):
                payload, sections = pack_bits(np.frombuffer(b"".join(documents[row:end]), dtype=ID), codes, lengths)
                start = start_of[batch.column("part")[row].as_py()] + batch.column("before")[row].as_py()
                lists = [batch.column("id").slice(row, end - row), pa.array(sizes[row:end]), pa.array(sections)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start]), *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                     pa.array([payload], pa.binary())], ["start", "documents", "n_tokens", "sections", "payload"])

    kind = tokens.schema["id"].dataType.simpleString()
    blocks = tokens.mapInArrow(
        encode, f"start long, documents array<{kind}>, n_tokens array<long>, sections array<long>, payload binary")
    blocks.write.parquet(f"{folder}/blocks")
    used = np.flatnonzero(lengths)
    tokens.sparkSession.createDataFrame(pd.DataFrame({"token": used, "bits": lengths[used]}), "token long, bits long").coalesce(1).write.parquet(
        f"{folder}/code_lengths")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian) of every document in a folder of token files."""
    blocks, used = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/code_lengths").toPandas()
    lengths = np.zeros(int(used["token"].max()) + 1 if len(used) else 0, dtype=np.int64)
    lengths[used["token"]] = used["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, sizes = decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                counts = batch.column("n_tokens")[row].values.to_numpy()
                ends = np.cumsum(counts)
                ids = unpack_bits(batch.column("payload")[row].as_py(), batch.column("sections")[row].values.to_numpy(),
                                  int(ends[-1]), symbols, sizes).astype("<u4")
                pieces = [ids[end - count:end].tobytes() for end, count in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("documents")[row].values, pa.array(batch.column("start")[row].as_py() + ends - counts),
                     pa.array(counts), pa.array(pieces, pa.binary())], ["id", "start", "n_tokens", "ids"])

    kind = blocks.schema["documents"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"id {kind}, start long, n_tokens long, ids binary")


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document, write the ids to files and return what the files hold, with a checksum.

    ``tokenizer`` is a tokenizer file; by default the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    files = store_root(spark, "token-files")
    write_files(stored(tokenize(texts, path, end_id=1), "token-ids"), files)
    return read_files(spark, files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").cast("long").alias("ids_crc32"))
