"""Byte-level BPE, collocations and Merkle proofs against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.llm import byte_merges, merkle, phrases
from salesmart.llm.byte_tokens import SPLIT

ODD = [None, "", " ", "\n\n", "x", "a\tb\x0bc", "日本語 🙂 text", "Same same, same same same SAME", "e" * 5000, "<|endoftext|> a  b ", " " * 9000 + "a"]


@pytest.fixture(scope="module")
def public():
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=byte_merges.byte_merges().ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aabehrtin' 0=é日\n", max_size=80), st.text("ab-", max_size=9).map(lambda t: t * 20)))
def test_ids_equal_those_of_merging(public, text):
    merges = byte_merges.byte_merges()
    ids = next(merges.encode([text])).tolist()
    assert ids == public.encode_ordinary(text)
    assert merges.decode(ids) == text.encode()


def test_texts_become_ids_and_bytes_again(spark, public):
    frame = spark.createDataFrame([(i, t, -1) for i, t in enumerate([*ODD, *ODD])], "doc_id long, text string, token_ids int")
    found = byte_merges.decode_ids(byte_merges.encode_texts(frame)).collect()
    assert len(found) == 2 * len(ODD)
    assert byte_merges.encode_texts(frame, decoded="decoded").collect() == found
    for r in found:
        assert r["token_ids"] == (None if r["text"] is None else public.encode_ordinary(r["text"]))
        assert (None if r["decoded"] is None else bytes(r["decoded"]).decode()) == r["text"]
    assert byte_merges.decode_ids(byte_merges.encode_texts(frame.limit(0))).count() == 0


def _collocations(rows, least, top):
    """Counts every phrase of every piece on its own."""
    times, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            times[lang or "und"].update(tuple(words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    for lang, count in times.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inner = {
            p[i : i + m]
            for p, a in frequent.items()
            for m in range(2, len(p))
            for i in range(len(p) - m + 1)
            if 100 * a >= 80 * count[p[i : i + m]]
        }
        found = []
        for p in set(frequent) - inner:
            a = count[p]
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n[lang], -score


def test_collocations_equal_plain_counts(spark):
    chance = random.Random(3)
    words = ["New", "york", "city", "of", "the", "é", "日本", "A\x1fb", "x" * 40]
    texts = ["".join(w + chance.choice([" ", " ", " \t", ", ", ".\n"]) for w in chance.choices(words, k=60)) for _ in range(90)]
    texts += ["in the middle of the night. " * 40] * 3
    rows = [(chance.choice(["en", "fr", None]), t) for t in [*texts, *ODD, *ODD]]
    frame = spark.createDataFrame(rows, "lang string, text string")
    for least, top in ((30, 2000), (5, 12)):
        found = phrases.collocations(frame, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == sorted(_collocations(rows, least, top))
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_long_texts_are_parsed_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 50)
    chance = random.Random(4)
    texts = [b"".join(b"w%d" % chance.randint(0, 99) + chance.choice([b" ", b"\n", b"  \n "]) for _ in range(n)) for n in (0, 1, 400, 7, 90)]
    found, wanted = Counter(), Counter()
    for group, _, ahead in phrases._parts(texts):
        for _, chunk, own in zip(*phrases.parse(group, ahead)):
            words = re.findall(rb"[^ \n]+|\n+", chunk)
            starts = [i for i, w in enumerate(words) if w[:1] != b"\n"][:own]
            found.update(tuple(words[i : i + m]) for i in starts for m in range(1, 5) if i + m <= len(words) and b"\n" not in words[i : i + m])
    for text in texts:
        for piece in text.split(b"\n"):
            words = piece.split()
            wanted.update(tuple(words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    assert found == wanted


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def _proofs(groups):
    """Hashes the whole tree level by level; ``groups`` are lists of (id, leaf, changed leaf)."""
    trees = [_levels([leaf for _, leaf, _ in rows]) for rows in groups]
    top = _levels([tree[-1][0] for tree in trees])
    for number, (rows, tree) in enumerate(zip(groups, trees)):
        for place, (row, leaf, node) in enumerate(rows):
            proof = []
            for levels, at in ((tree, place), (top, number)):
                for nodes in levels[:-1]:
                    run = at - at % 8
                    left, right = nodes[run:at], nodes[at + 1 : run + 8]
                    proof += left + right
                    node = _digest(*left, node, *right)
                    at //= 8
            yield row, leaf, tree[-1][0], top[-1][0], _digest(*proof), node


def test_proofs_equal_a_plainly_hashed_tree(spark):
    sizes = {None: 3, "": 1, "a": 5000, "b": 64, **{f"c{i}": i for i in range(1, 10)}}
    rows = [(i * 7 % 6007 if i % 50 else None, lang, t, 0) for lang, n in sizes.items() for i, t in enumerate(np.resize(np.array(ODD, object), n))]
    schema = "doc_id long, lang string, text string, leaf int"
    frame = spark.createDataFrame(rows, schema).repartition(5)
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    changed = merkle.leaf_digest(F.col("doc_id"), F.upper("text"))
    found = merkle.prove_rows(frame, leaf, changed).collect()

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, lang, text, _ in rows:
        groups[lang].append((i, _digest(part(i), part(text)), _digest(part(i), part(text and text.upper()))))
    ordered = [sorted(groups[k], key=lambda r: (r[0] is not None, *(v or 0 for v in r))) for k in sorted(groups, key=lambda k: (k is not None, k or ""))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _proofs(ordered)))
    unchanged = merkle.prove_rows(frame, leaf).where("folded_root = root").count()
    assert unchanged == len(rows)
    assert merkle.prove_rows(frame.limit(0), leaf).count() == 0
