"""Collocations: phrases whose words stand together more often than apart, by language.

Texts repeat themselves, so phrases are counted on a dictionary of text chunks.

1. Parsing. A text is cut before every word whose hash says so. The cuts
   depend on nothing but the words, so copies of a passage give equal chunks
   wherever they stand. A chunk reaches three words into the next one, and each
   phrase belongs to the chunk in which it starts: it is whole there, and counted once.
2. Screening. Pairs of neighbouring words are counted by hash in every distinct
   chunk, times how often the chunk was found. A phrase can't be frequent unless all
   its pairs are. Frequent pairs mark a bitmap of fixed size; equal marks of
   different pairs only let more phrases through to the exact count.
3. Counting. Phrases that pass are counted as text, times the chunk's frequency.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.stored import Scratch
from salesmart.operators.joins import skew_join_many

#: Words of the longest phrase.
LONGEST = 4
#: One word in so many begins a chunk.
CHUNK_WORDS = 24
#: Bytes that a task works on at once.
HELD = 2_000_000
#: Distinct pairs that a task holds, and that a range of hash values holds at most.
HELD_PAIRS = 4_000_000
#: The bitmap of frequent pairs has 2 to this number of bits: 32 MB.
MARK_BITS = 28

SPACE, END = 32, 10
#: Lower-cases A-Z, turns tabs into spaces and marks that end a piece of text into line feeds.
_PLAIN = bytearray(range(256))
_PLAIN[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_PLAIN[ord("\t")] = SPACE
for _mark in b".,;:!?\n\x0b\x0c\r":
    _PLAIN[_mark] = END
_PLAIN = bytes(_PLAIN)
_GAP = re.compile(rb"[ \n]")
_AHEAD = re.compile(rb"(?:[ \n]+[^ \n]+){0,%d}" % (LONGEST - 1))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2 to the 64."""
    base = 0x9E3779B97F4A7C15
    factors = np.full((2, count), np.array([[base], [pow(base, -1, 2**64)]], np.uint64))
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """Where the words of several texts lie, with white space between words cut to one character.

    ``data`` holds the texts, ``start`` and ``end`` the place of each word in
    it, ``text`` the number of its text, ``last`` whether a piece ends after it,
    and ``hash`` a hash of the word alone.
    """

    def __init__(self, texts: list[bytes]) -> None:
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        inside = (raw != SPACE) & (raw != END)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        start, end = edges[::2], edges[1::2]
        line_feeds = np.concatenate([[0], np.cumsum(raw == END)])
        self.last = np.append(line_feeds[start[1:]] > line_feeds[end[:-1]], [True] * (len(start) > 0))
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
        raw, between = raw.copy(), end[:-1]
        raw[between] = np.where(self.last[:-1], END, SPACE)
        inside[between] = True
        self.data = raw[inside]
        self.end = np.cumsum(end - start + 1) - 1
        self.start = self.end - (end - start)
        power, inverse = _powers(1 << max(16, int(len(self.data)).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)], dtype=np.uint64)])
        self.hash = _mix((sums[self.end] - sums[self.start]) * inverse[self.start])

    def __len__(self) -> int:
        return len(self.start)


def _parts(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[int], np.ndarray]]:
    """Groups of about ``HELD`` bytes: the texts, their numbers, and how many last words of each are only looked at.

    A longer text comes in several parts, each but the last with the beginning
    of the next one.
    """
    group, numbers, ahead, held = [], [], [], 0
    for number, text in enumerate(texts):
        at = 0
        while at < len(text):
            gap = _GAP.search(text, at + HELD)
            stop = gap.start() if gap else len(text)
            seen = _AHEAD.match(text, stop).end()
            group.append(text[at:seen])
            numbers.append(number)
            ahead.append(len(text[stop:seen].split()))
            held += seen - at
            at = stop if seen < len(text) or ahead[-1] else len(text)
            if held > HELD:
                yield group, numbers, np.array(ahead)
                group, numbers, ahead, held = [], [], [], 0
    if group:
        yield group, numbers, np.array(ahead)


def parse(texts: list[bytes], ahead: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Chunks of texts: the number of the text, the chunk, and how many of its words start phrases that count."""
    words = Words(texts)
    ends = np.searchsorted(words.text, np.arange(len(texts)), "right")
    first = np.concatenate([[True], words.text[1:] != words.text[:-1]])[: len(words)]
    cut = np.flatnonzero(first | (words.hash % np.uint64(CHUNK_WORDS) == 0))
    text = words.text[cut]
    after = np.append(cut[1:], len(words))[: len(cut)]
    own = np.minimum(after, ends[text] - ahead[text]) - cut
    stop = np.minimum(after + LONGEST - 1, ends[text])
    data = words.data.tobytes()
    found = [data[a:b] for a, b in zip(words.start[cut], words.end[stop - 1])]
    some = np.flatnonzero(own > 0)
    return text[some], [found[i] for i in some], own[some]


class Chunks:
    """The words of dictionary chunks, and which pairs of neighbours count."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words = words = Words(batch.column("chunk").cast(pa.binary()).to_pylist())
        first = np.searchsorted(words.text, np.arange(batch.num_rows))
        #: Words whose phrases count here, and how often the chunk was found.
        self.own = np.arange(len(words)) - first[words.text] < batch.column("own").to_numpy()[words.text]
        self.times = batch.column("times").to_numpy()[words.text]
        langs = batch.column("lang").dictionary_encode()
        self.lang = langs.indices.to_numpy()[words.text]
        self.langs = langs.dictionary
        seeds = np.array([xxhash.xxh3_64_intdigest(lang) for lang in self.langs.to_pylist()], np.uint64)
        #: A hash of each word with the next one in its language, and whether the next one is in the same piece.
        self.pair = _mix(words.hash * np.uint64(3) + np.roll(words.hash, -1) + seeds[self.lang])
        self.joined = ~words.last

    def phrases(self, start: np.ndarray, count: int) -> pa.Table:
        """Rows (lang, phrase, times) for the phrases of ``count`` words that start at the given ones."""
        a, b = self.words.start[start], self.words.end[start + count - 1]
        ends = np.concatenate([[0], np.cumsum(b - a)])
        data = self.words.data[np.repeat(a - ends[:-1], b - a) + np.arange(ends[-1])]
        texts = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        table = pa.table({"lang": self.lang[start], "phrase": texts, "times": self.times[start]})
        table = table.group_by(["lang", "phrase"]).aggregate([("times", "sum")])
        return pa.table({"lang": self.langs.take(table["lang"].combine_chunks()), "phrase": table["phrase"], "times": table["times_sum"]})


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _dictionary(frame: DataFrame, lang: str, text: str) -> DataFrame:
    """Rows (lang, chunk, own, times): every distinct chunk of a language and how often it was found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.translate(_PLAIN) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for group, numbers, ahead in _parts(texts):
                owner, chunks, own = parse(group, ahead)
                langs = batch.column("lang").take(pa.array(np.array(numbers)[owner]))
                yield pa.RecordBatch.from_arrays([langs, pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(own, pa.int32())], names=["lang", "chunk", "own"])

    texts = frame.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return texts.mapInArrow(run, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _frequent_pairs(chunks: DataFrame, least: int) -> np.ndarray:
    """The bitmap that marks the hashes of pairs found ``least`` times or more.

    Each range of hash values is summed up by one task, which returns its stretch of the bitmap.
    """
    distinct = chunks.agg(F.sum("own")).first()[0] or 0
    split = max(3, (distinct // HELD_PAIRS).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            key, total = _sums(np.concatenate(keys), np.concatenate(counts))
            bounds = np.searchsorted(key, np.array([i << (64 - split) for i in range(1, 1 << split)], np.uint64))
            within = np.split((key >> np.uint64(32 - split)).astype(np.uint32), bounds)
            totals = np.split(np.minimum(total, least).astype(np.uint32), bounds)
            columns = [pa.array(range(1 << split), pa.int32()), *(pa.array([a.tobytes() for a in c], pa.binary()) for c in (within, totals))]
            return pa.RecordBatch.from_arrays(columns, names=["part", "keys", "counts"])

        for batch in batches:
            found = Chunks(batch)
            some = found.own & found.joined
            key, total = _sums(found.pair[some], found.times[some])
            keys.append(key)
            counts.append(total)
            held += len(key)
            if held > HELD_PAIRS:
                yield flush()
                keys, counts, held = [], [], 0
        if held:
            yield flush()

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(k, np.uint32) for k in group["keys"]])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in group["counts"]])
        key, total = _sums(keys, counts.astype(np.int64))
        bits = np.zeros(1 << (MARK_BITS - split), bool)
        bits[key[total >= least] >> np.uint32(32 + split - MARK_BITS)] = True
        return pd.DataFrame({"part": [group["part"].iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    counted = chunks.mapInArrow(count, "part int, keys binary, counts binary")
    marked = counted.groupBy("part").applyInPandas(mark, "part int, bits binary")
    marks = np.zeros((1 << split, 1 << (MARK_BITS - split - 3)), np.uint8)
    for row in marked.toLocalIterator():
        marks[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.reshape(-1)


def frequent_phrases(frame: DataFrame, least: int = 30, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Counts over all texts, by language: (phrases, words).

    ``phrases`` has rows (lang, phrase, words, times) for all phrases of up to
    four words that occur ``least`` times or more within pieces of text,
    overlapping ones included. ``words`` has rows (lang, n) with the number of
    words. See ``collocations`` for what words and pieces are.
    """
    spark = frame.sparkSession
    scratch = Scratch(spark, "phrases")
    chunks = scratch.store(_dictionary(frame, lang, text))
    marks = spark.sparkContext.broadcast(_frequent_pairs(chunks, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Chunks(batch)
            bit = found.pair >> np.uint64(64 - MARK_BITS)
            frequent = found.joined & (marks.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            starts = found.own
            for words in range(1, LONGEST + 1):
                table = found.phrases(np.flatnonzero(starts), words)
                yield from table.append_column("words", pa.array(np.full(len(table), words, np.int32))).combine_chunks().to_batches()
                starts = starts & np.append(frequent[words - 1 :], np.zeros(words - 1, bool))[: len(starts)]

    counted = chunks.mapInArrow(count, "lang string, phrase string, times long, words int")
    phrases = counted.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    result = phrases.checkpoint(), totals.checkpoint()
    scratch.remove()
    return result


def _inner_phrases(words: int) -> list[tuple[int, int]]:
    """Where shorter phrases of two words or more lie in one of so many words: (first word from 1, words)."""
    return [(at, size) for size in range(2, words) for at in range(1, words - size + 2)]


def collocations(frame: DataFrame, least: int = 30, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The strongest phrases of two to four words in each language.

    Words end at spaces and tabs; pieces end at ``.,;:!?`` and at line breaks, and no
    phrase crosses them. A-Z count as a-z. A phrase is scored by its weakest
    cut into two parts: 2,000,000 times its occurrences over those of both parts.
    A phrase is left out if a longer one around it has at least 80 % of its occurrences.

    A null language counts as ``und``; null and empty texts have no phrase, and
    repeated rows count each time. Columns: lang, rank (from 1, at most
    ``top``), phrase, a, l, r (occurrences of the phrase and of the parts at the
    weakest cut, the earliest one in a tie), n (words of the language) and
    score. Equal scores are ordered by a, falling, then by phrase.
    """
    phrases, totals = frequent_phrases(frame, least, lang, text)
    word = F.split("phrase", " ")
    joined = lambda at, size: F.array_join(F.slice(word, F.lit(at), size), " ")
    candidates = phrases.where("words > 1").withColumnRenamed("times", "a")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", "words", cut)
    cuts = cuts.withColumns({"first": joined(1, F.col("k")), "rest": joined(F.col("k") + 1, F.col("words") - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        sides = phrases.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("times").alias(name))
        cuts = skew_join_many(cuts, sides, [("lang", "_lang"), (part, "_part")], "inner").drop("_lang", "_part")
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)").alias("score")
    weakest = F.min(F.struct(score, "k", "a", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(weakest).select("lang", "phrase", "cut.*").drop("k")

    inner = [F.when(F.col("words") == size, F.array(*[joined(*i) for i in _inner_phrases(size)])) for size in range(3, LONGEST + 1)]
    around = candidates.where("words > 2").select("lang", F.explode(F.coalesce(*inner)).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")

    place = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    ranked = kept.withColumn("rank", place).where(F.col("rank") <= top)
    named = ranked.join(totals, "lang")
    return named.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
