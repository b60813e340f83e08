"""Language, packing, quality, pieces and private data on small made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import language, packing, private_data, quality, sentence_pieces
from salesmart.llm.byte_tokens import byte_bpe, token_ids
from salesmart.llm.lattice import best_pieces, build_trie, find_pieces, forward, log_forward

ENGLISH = "the house and the garden are old but the water is clear and the people like it here".split()
GERMAN = "das haus und der garten sind alt aber das wasser ist klar und die leute sind gern hier".split()
ODD = [None, "", " ", "\n\n", "x", "a\tb\x0bc", "日本語 🙂 text", "same same same same same same", "1² ½ _", "e" * 5000, "<|endoftext|> a  b "]


def _texts(words, n, seed):
    chance = random.Random(seed)
    return [" ".join(chance.choices(words, k=30)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "kept", -1) for i, t in enumerate([*ODD, *ODD])]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words long")


def test_tokens_equal_those_of_the_files_own_library():
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*ODD[1:], *_texts(ENGLISH, 3, 1), "don't  stop\n\n now 12345 äöü"]:
        assert token_ids(byte_bpe(), text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_encoded():
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = " " * 2_000_000
    for text in (f"{long}a", f"a b{long}", f"x\n{long}<|endoftext|>b", "a" + "\n" * 150_000 + "b"):
        assert token_ids(byte_bpe(), text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_lattice_equals_every_segmentation():
    pieces = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4, "ä".encode(): 5}
    score = np.log([0.3, 0.2, 0.15, 0.1, 0.2, 0.04, 0.01])
    texts = {i: p.decode() for p, i in pieces.items()}
    words = ["abab", "a", "bäab", "aaba?", "b" * 9]

    def cuts(word):
        if not word:
            return [[]]
        own = [i for i, p in texts.items() if word.startswith(p)] or ([6] if word[0] == "?" else [])
        return [[i, *rest] for i in own for rest in cuts(word[len(texts.get(i, "?")) :])]

    lattice = find_pieces(build_trie(pieces), words, unknown=6)
    best, counts = best_pieces(lattice, score)
    total = forward(lattice, np.exp(score)[:, None])[lattice.last, 0]
    for word, ids, chance in zip(words, np.split(best, np.cumsum(counts)[:-1]), total, strict=True):
        sums = [score[c].sum() for c in cuts(word)]
        assert score[ids].sum() == pytest.approx(max(sums))
        assert chance == pytest.approx(np.exp(sums).sum())


def test_long_words_are_summed_over_all_segmentations():
    pieces = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4}
    chance = np.array([[0.3, 1e-6], [0.2, 1e-7], [0.15, 1e-5], [0.1, 1e-8], [0.2, 1e-9], [1e-9, 1e-9]])
    words = ["ab" * 250, "b" * 1500, "a"]
    found = log_forward(find_pieces(build_trie(pieces), words, unknown=5), chance)
    found = found[find_pieces(build_trie(pieces), words, unknown=5).last]
    for word, row in zip(words, found, strict=True):
        for model in (0, 1):
            total = [Decimal(1)]
            for end in range(1, len(word) + 1):
                fits = [(p, i) for p, i in pieces.items() if word[:end].endswith(p.decode())]
                total.append(sum(total[end - len(p)] * Decimal(float(chance[i, model])) for p, i in fits))
            assert row[model] == pytest.approx(float(total[-1].ln()))


def test_pieces_decode_to_the_same_text(spark, odd):
    encoded = sentence_pieces.encode_texts(odd)
    rows = sentence_pieces.decode_pieces(encoded).collect()
    assert len(rows) == 2 * len(ODD)
    assert sentence_pieces.encode_texts(odd, decoded="decoded").collect() == rows
    assert all(r["decoded"] == r["text"] for r in rows)
    assert sentence_pieces.encode_texts(odd.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark, odd):
    made = [(t, "en") for t in _texts(ENGLISH, 40, 2)] + [(t, "de") for t in _texts(GERMAN, 40, 3)]
    labelled = spark.createDataFrame([*made, (None, "en"), ("text", None)], "text string, lang string")
    model = language.learn_languages(labelled)
    assert model.languages == ["de", "en"]
    unseen = [(t, "en") for t in _texts(ENGLISH, 20, 4)] + [(t, "de") for t in _texts(GERMAN, 20, 5)]
    found = language.identify_languages(spark.createDataFrame(unseen, "text string, lang string"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found)
    rows = language.identify_languages(odd, model).collect()
    assert len(rows) == 2 * len(ODD)
    assert {r["lang_pred"] for r in rows if not any(map(str.isalpha, r["text"] or ""))} == {"und"}
    nothing = language.learn_languages(labelled.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(odd, nothing).collect()} == {"und"}


def test_every_labelled_text_counts(spark):
    texts = _texts([f"{w}{k}" for w in ENGLISH for k in range(100)], 5000, 16)
    labelled = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    together = spark.createDataFrame([(" ".join(texts), "en")], labelled.schema)
    model = language.learn_languages(labelled)
    assert np.allclose(model.chance, language.learn_languages(together).chance, rtol=1e-9, atol=0)
    scores = sorted(r["char_score"] for r in language.identify_languages(labelled, model).collect())
    low, middle = scores[249], scores[2499]
    assert language.least_char_scores(labelled, model)["en"] == middle - language.FAR_BELOW * max(middle - low, 0.05)


def test_best_cuts_cost_least():
    chance = random.Random(6)
    for _ in range(50):
        at = np.cumsum([0] + [chance.randint(1, 5) for _ in range(8)])
        penalty = np.array([0.0] + [chance.choice([0, 1, 3]) for _ in range(8)])
        cost, _ = packing.best_cuts(at, penalty, 6)
        options = []
        for chosen in itertools.chain.from_iterable(itertools.combinations(range(1, 8), k) for k in range(8)):
            cuts = [0, *chosen, 8]
            if all(at[b] - at[a] <= 6 for a, b in itertools.pairwise(cuts)):
                options.append(sum(6 - (at[b] - at[a]) + penalty[b] for a, b in itertools.pairwise(cuts)))
        assert cost[-1] == min(options)


@pytest.mark.parametrize("held", [packing.HELD, 700])
def test_packed_tokens_are_all_there_once(spark, odd, held, monkeypatch):
    monkeypatch.setattr(packing, "HELD", held)
    pieces = packing.pack_documents(odd.coalesce(1), length=256).collect()
    for doc, text in enumerate([*ODD, *ODD]):
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4")
        assert ids.tolist() == [*token_ids(byte_bpe(), text), 1]
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"]):
        end = 0
        for piece in group:
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 256
    assert packing.pack_documents(odd.limit(0)).count() == 0


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_ledger(spark, odd):
    texts = [*_texts(ENGLISH, 10, 7), "a b c\na b c\n \na b c d\n#|", " ".join("a b c d a b c".split() * 20)]
    frame = odd.unionByName(spark.createDataFrame([(100 + i, t, "", 0) for i, t in enumerate(texts)], odd.schema))
    ledger = quality.judge(quality.measure(frame))
    rows = ledger.withColumn("kept", quality.passes(quality.STANDARD)).collect()
    assert len(rows) == frame.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _measures(r["text"])
    lost = quality.ablation(ledger, quality.BASE).collect()
    assert {r["rule"]: r["failed"] for r in lost}["few_words"] == sum(r["n_words"] < 50 for r in rows)
    assert [r["failed"] for r in quality.ablation(ledger.limit(0), quality.BASE).collect()] == [0, 0]
    kept = quality.keep_good(frame)
    assert kept.columns == frame.columns
    assert kept.count() == sum(r["kept"] for r in rows)


# The addresses, numbers and keys below are made up for the test.
PRIVATE = [
    "write to a.b@mail.example.com%x@d.example.org, or to @none",
    "hosts 10.0.0.1.2.3.4.5 and 999.1.1.1, version 1.2.3",
    "card 4111 1111-1111 1111 and 4111111111111112",
    "call +1 (909) 555-2931 or +12",
    'the token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" 🙂 x@y.example.com',
    "password=b7db7aa4a5fcc78305 end",
    "1" * 3000 + ".2.3.4 " + "a" * 3000,
]
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))]
    return {
        "email": lambda: True,
        "ip": lambda: all(len(p) < 100 and int(p) <= 255 for p in found.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def test_private_data_spans(spark, odd):
    frame = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(PRIVATE * 3)], odd.schema)
    rows = private_data.find_private_data(frame).collect()
    for r in rows:
        wanted = [(k, m.start(), m.end()) for k, p in RULES.items() for m in re.finditer(p, r["text"]) if _valid(k, m[0])]
        assert [tuple(s) for s in r["spans"] if s["kind"] != "secret"] == wanted
    secrets = {r["text"][s["start"] : s["end"]] for r in rows for s in r["spans"] if s["kind"] == "secret"}
    assert {"04dbebab91ab85687d33eeaaf9ac699e1188f962", "b7db7aa4a5fcc78305"} <= secrets
    masked = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(frame).collect()}
    assert masked[4] == 'the token = "<secret>" 🙂 <email>'
    assert masked[2] == "card <card> and 4111111111111112"
    assert all(r["spans"] == [] for r in private_data.find_private_data(odd).collect())
    assert [r["text"] for r in private_data.mask_private_data(odd).orderBy("doc_id").collect()] == [*ODD, *ODD]
    assert private_data.find_private_data(odd.limit(0)).count() == 0


def test_any_value_of_a_credential_name_is_judged(spark, odd):
    # The passwords are made up for the test.
    values = {
        "log in with password=hunter2, then wait": "hunter2",
        'pwd: "Tr0ub4dor&3" for all': "Tr0ub4dor&3",
        "{'db_password': 'correct horse'}": "correct horse",
        "PASSWORD = sesame.": "sesame",
        "author: Smith wrote it at 10:30": None,
        "the password is not here": None,
    }
    others = [*PRIVATE, *(f"see chapter/section-{i}00 and 2024-01-{i}0/2024-02" for i in range(1, 9))]
    frame = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate([*values, *others])], odd.schema)
    for r in private_data.find_private_data(frame).where(f"doc_id < {len(values)}").collect():
        found = [r["text"][s["start"] : s["end"]] for s in r["spans"]]
        assert found == [v for v in [values[r["text"]]] if v]


def test_texts_in_no_learned_language_are_dropped(spark):
    finnish = "talo ja puutarha ovat vanhoja mutta vesi on kirkasta ja ihmiset viihtyvät täällä hyvin".split()
    chance = random.Random(8)
    gibberish = ["".join(chance.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(60)]
    known = [(t, "en") for t in _texts(ENGLISH, 60, 9)] + [(t, "de") for t in _texts(GERMAN, 60, 10)]
    unlabelled = [(t, None) for t in [*_texts(finnish, 5, 11), " ".join(gibberish)]]
    docs = spark.createDataFrame([*known, *unlabelled], "text string, lang string")
    kept = corpus_pipeline.documents_in_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted(known)


def test_rare_languages_keep_their_unlabelled_texts_and_columns(spark):
    finnish = "talo ja puutarha ovat vanhoja mutta vesi on kirkasta ja ihmiset viihtyvät täällä hyvin".split()
    known = [(t, "en", -7, [i]) for i, t in enumerate(_texts(ENGLISH, 600, 12))] + [(t, "fi", -7, None) for t in _texts(finnish, 8, 13)]
    unlabelled = [(t, None, -7, None) for t in _texts(finnish, 5, 14)]
    docs = spark.createDataFrame([*known, *unlabelled], "text string, lang string, score int, spans array<int>")
    kept = corpus_pipeline.documents_in_known_languages(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert Counter(r["lang"] for r in kept.collect()) == {"en": 600, "fi": 13}
    masked = corpus_pipeline.private_data.mask_private_data(docs.withColumn("text", F.lit("to a@b.example.com"))).collect()
    assert {r["text"] for r in masked} == {"to <email>"}
    assert sum(r["spans"] is not None for r in masked) == 600 and {r["score"] for r in masked} == {-7}


def test_all_stages_of_the_pipeline(spark, tmp_path):
    chance = random.Random(15)
    texts = [" ".join(chance.choices([f"{w}{k}" for w in ENGLISH for k in "abcdefgh"], k=80)) for _ in range(12)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, texts[3], "too short", None])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == set(range(12))
