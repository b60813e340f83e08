"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, so
no single segmentation has to be right. Piece probabilities are fitted by
expectation-maximisation over the distinct words of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.lattice import find_pieces, forward, log_forward, piece_shares
from salesmart.llm.sentence_pieces import MARK, Pieces, read_pieces
from salesmart.llm.word_table import WordTable, in_groups, runs_of_texts
from salesmart.session import materialize

#: Longest word whose probability a plain number can hold. Longer ones are
#: summed as logarithms, and in fitting they are cut, so that pieces are counted from runs of this length.
RUN = 24
#: Chance of a character outside the vocabulary, the same in every language.
UNKNOWN_CHANCE = 1e-9
UNDETERMINED = "und"
#: Characters of words whose segmentations are held at once.
LATTICE_CHARS = 100_000
#: Distinct words whose scores a task remembers.
KEPT_WORDS = 200_000
#: How far below the median of a language's texts one may lie, in distances from there to the lowest twentieth.
FAR_BELOW = 4.0
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Languages, the log share of each, and piece chances with a column per language."""

    languages: list[str]
    log_share: np.ndarray
    chance: np.ndarray
    pieces: Pieces


def _runs(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words with their leading marker, cut into runs; and the word of each run."""
    marked = [MARK + w for w in words]
    runs = [w[i : i + RUN] for w in marked for i in range(0, len(w), RUN)]
    return runs, np.repeat(np.arange(len(words)), [-(-len(w) // RUN) for w in marked])


def _scores_of_some(words: list[str], pieces: Pieces, chance: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(words), chance.shape[1]))
    marked = [MARK + w for w in words]
    long = np.fromiter((len(w) > RUN for w in marked), bool, len(marked))
    for some, sums in ((~long, lambda *of: np.log(forward(*of))), (long, log_forward)):
        if some.any():
            lattice = find_pieces(pieces.trie, [marked[i] for i in np.flatnonzero(some)], pieces.unknown)
            scores[some] = sums(lattice, chance)[lattice.last]
    return scores


def word_scores(words: list[str], pieces: Pieces, chance: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, over all segmentations.

    The lattices of many words take far more memory than the words, so they are
    made for ``LATTICE_CHARS`` characters at a time.
    """
    groups = [_scores_of_some(some, pieces, chance) for some in in_groups(words, LATTICE_CHARS)]
    return np.concatenate(groups) if groups else np.zeros((0, chance.shape[1]))


def learn_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    vocabulary: str | None = None,
    rounds: int = 3,
) -> LanguageModel:
    """Fit piece probabilities from all labelled texts; rows with a null text or language don't count.

    Each distinct word of a language is cut into pieces once a round, however
    often it occurs. What reaches the driver is one row per language and per
    piece used in it.
    """
    pieces = read_pieces(vocabulary)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    size = len(pieces.texts)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((size, 0)), pieces)
    words = materialize(
        rows.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word")
        .count()
    )
    shared = labelled.sparkSession.sparkContext.broadcast(pieces)
    number = {k: i for i, k in enumerate(languages)}
    chance = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds):
        chance[pieces.unknown] = UNKNOWN_CHANCE

        def used(frames: Iterator[pd.DataFrame], chance: np.ndarray = chance) -> Iterator[pd.DataFrame]:
            flat = chance.T.reshape(-1, 1)  # one language after another, so that a word is cut for its own only
            total = np.zeros(len(flat))
            for frame in frames:
                runs, word = _runs(frame["word"].tolist())
                lattice = find_pieces(shared.value.trie, runs, shared.value.unknown)
                row = word[np.searchsorted(lattice.last, lattice.end)]
                lattice.piece = lattice.piece + size * frame["lang"].map(number).to_numpy()[row]
                share, _ = piece_shares(lattice, flat)
                total += np.bincount(lattice.piece, share[:, 0] * frame["count"].to_numpy()[row], len(flat))
            found = np.flatnonzero(total)
            yield pd.DataFrame({"piece": found % size, "lang": found // size, "used": total[found]})

        sums = words.mapInPandas(used, "piece long, lang long, used double").groupBy("piece", "lang").agg(F.sum("used").alias("used"))
        found = sums.toPandas()
        chance = np.full(chance.shape, 0.1)
        chance[found["piece"], found["lang"]] += found["used"]
        chance /= chance.sum(0)
    chance[pieces.unknown] = UNKNOWN_CHANCE
    total = sum(counts.values())
    return LanguageModel(languages, np.log([counts[k] / total for k in languages]), chance, pieces)


def identify_languages(frame: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``char_score`` from whole texts.

    The score is the probability of the language among the learned ones, the
    other the text's log-probability in it per character, which is low for texts
    in none of them.

    A null text, one without a letter, and any text under a model without
    languages get ``und``, score 0 and no ``char_score``. Of equally probable languages the first
    in name order counts. Rows stay as they are, repeated ones too; columns
    already named like the new ones are replaced.
    """
    kept = frame.drop("lang_pred", "score", "char_score")
    number = F.lit(None).cast("double")
    schema = kept.withColumns({"lang_pred": F.lit(None).cast("string"), "score": number, "char_score": number}).schema
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        table = WordTable(lambda words: (word_scores(words, m.pieces, m.chance), np.ones(len(words), np.int64)), KEPT_WORDS)
        for batch in batches:
            texts = [t if t and m.languages and _LETTER.search(t) else "" for t in batch.column(text).to_pylist()]
            names, scores, char_scores = [], [], []
            for known, rows in zip(texts, runs_of_texts(table, lambda t: t.lower().split(), texts), strict=True):
                if not known:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    char_scores.append(None)
                    continue
                fit = rows.sum(0)
                total = fit + m.log_share
                best = int(total.argmax())
                names.append(m.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
                char_scores.append(float(fit[best]) / sum(len(w) + 1 for w in known.split()))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(char_scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score", "char_score"])

    return kept.mapInArrow(run, schema)


def least_char_scores(labelled: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """By language, the ``char_score`` below which a text is unlike the labelled ones of that language.

    All labelled texts count. A language none of whose texts is recognised has no limit.
    """
    if not model.languages:
        return {}
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    found = identify_languages(rows, model)
    usual = found.where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("char_score", [0.05, 0.5]).alias("at")).collect()
    limits = {r["lang"]: r["at"][1] - FAR_BELOW * max(r["at"][1] - r["at"][0], 0.05) for r in usual}
    return {name: limits.get(name, -np.inf) for name in model.languages}
