"""Toxicity scores for texts whose insults may be disguised.

A writer who hides a word sends it through a noisy channel: letters become
digits or signs (``1d10t``), repeat (``idiooot``) or stand apart (``i d i o t``).
Each stretch of text that may have passed the channel becomes a lattice of
characters: every reading of every position. A Viterbi search finds the reading
that a character trigram model of the whole corpus finds likeliest, the stretch
is replaced by it, and the restored text is scored.

The score rests on words and word beginnings (which cover inflected forms) that
are reliably commoner in texts labelled toxic, and on a logistic regression
over the evidence that a text holds.

Defined cases: a null or empty text holds no evidence and gets the score of a
text without any; an empty label table or one with a single class gives every
text the share of toxic labels (0.5 if there are none); repeated rows get equal
scores. Columns other than those named in the interface are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_rows, read, saved

#: Letters that a digit or sign may stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
        "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Log probability that the channel replaces a letter, keeps a digit, or repeats a letter.
REPLACED, KEPT, REPEATED = -1.0, -9.0, -0.7

#: Single characters set apart from each other, as in ``i d i o t``.
APART = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_\-]{1,2}[^\W_]){3,}(?![^\W_])")
#: What every such stretch holds when its characters are set apart by spaces.
SPACED = re.compile(r" [^\W_][ .*_\-]{1,2}[^\W_] ")
#: Within a token: letters next to stand-ins, or a letter three times.
DISGUISED = re.compile(r"(?:[0-9@$!|+€]*[^\W\d_]+)+[0-9@$|+€]*")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
WORD = re.compile(r"[^\W\d_]+")

#: The model's alphabet: 0 is any character outside a word; letters follow by code.
SYMBOLS = 64


def _symbol_table() -> np.ndarray:
    table = np.zeros(0x10000, np.int64)
    for code in range(0x10000):
        c = chr(code).lower()[:1]
        if c.isalpha():
            table[code] = ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % (SYMBOLS - 27)
    return table


def count_trigrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of character trigrams over all texts: ``gram``, ``n``.

    Each task adds up a table of fixed size and passes on its filled cells.
    """
    def run(batches):
        table, counts = _symbol_table(), np.zeros(SYMBOLS ** 3, np.int64)

        def add(texts):
            codes = np.frombuffer("\n\n".join(texts).encode("utf-32-le", "replace"), np.uint32)
            s = np.concatenate([[0, 0], table[np.minimum(codes, 0xFFFF)], [0]])
            counts[:] += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:],
                                     minlength=SYMBOLS ** 3)

        for batch in batches:
            held, size = [], 0
            for value in batch.column(0):
                held.append(value.as_py() or "")
                size += len(held[-1])
                if size > 1 << 20:
                    add(held)
                    held, size = [], 0
            add(held)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["gram", "n"])

    return (docs.select(text).mapInArrow(run, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def trigram_model(counts: DataFrame) -> np.ndarray:
    """log P(third | first two) with add-one smoothing; the table's size is
    fixed by the alphabet, so the driver may hold it."""
    table = np.ones(SYMBOLS ** 3)
    for gram, n in counts.collect():
        table[gram] += n
    table = table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def _lattice(stretch: str) -> list[list[tuple[str, float]]]:
    """The readings of each position, with the channel's log probability."""
    apart = re.fullmatch(r"\w(?:[ .*_\-]{1,2}\w)+", stretch)
    chars = re.sub(r"[ .*_\-]", "", stretch) if apart else stretch
    out = []
    for run in re.finditer(r"(.)\1*", chars, re.S):
        c, n = run[1], len(run[0])
        read = [(x, REPLACED) for x in LEET.get(c, "")] + [(c, KEPT if c in LEET else 0.0)]
        if n <= 2:
            out += [read] * n
        else:
            out.append([(x, p) for x, p in read] + [(x * 2, p + REPEATED) for x, p in read])
    return out


def decoder(model: np.ndarray) -> Callable[[str], str]:
    """A function that gives the likeliest reading of a lower-case stretch."""
    logp = model.ravel().tolist()

    @lru_cache(maxsize=1 << 12)
    def symbol(c: str) -> int:
        return 0 if not c.isalpha() else ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % (SYMBOLS - 27)

    def best_path(stretch: str) -> str:
        # A state is the last two symbols; only the best way into each goes on.
        beam = {(0, 0): (0.0, None)}
        for readings in [*_lattice(stretch), [(" ", 0.0)]]:
            following: dict = {}
            for (a, b), (score, path) in beam.items():
                for text, p in readings:
                    x, y, total = a, b, score + p
                    for c in text:
                        s = symbol(c)
                        total += logp[(x * SYMBOLS + y) * SYMBOLS + s]
                        x, y = y, s
                    if (x, y) not in following or total > following[x, y][0]:
                        following[x, y] = (total, (path, text))
            beam = following
        path, parts = max(beam.values(), key=lambda v: v[0])[1], []
        while path:
            path, text = path
            parts.append(text)
        return "".join(reversed(parts[1:]))

    return best_path


def token_reader(model: np.ndarray) -> Callable[[str], tuple[str, ...]]:
    """A function that gives the words of a lower-case token, disguises removed,
    and the first four and five letters of each longer word.

    A token without stand-ins or long repeats has a single reading.
    """
    decode = decoder(model)

    def plain(token: str) -> bool:
        return token.isalpha() and not TRIPLE.search(token)

    def terms(token: str) -> tuple[str, ...]:
        word = token.strip(".,;:!?\"'()*%#&<>")
        if plain(word):
            words = [word]
        else:
            token = APART.sub(lambda m: decode(m[0]), token)
            words = WORD.findall(DISGUISED.sub(lambda m: m[0] if plain(m[0]) else decode(m[0]), token))
        return tuple(t for w in words for t in (w, w[:4] + "-", w[:5] + "-")[:1 + (len(w) > 4) + (len(w) > 5)])

    return lru_cache(maxsize=1 << 16)(terms)


def restore(text: str | None, terms: Callable[[str], tuple[str, ...]]) -> set[str]:
    """The distinct terms of a whole text."""
    text = (text or "").lower()
    apart = APART.findall(text) if SPACED.search(text) else []
    return set(chain.from_iterable(map(terms, {*text.split(), *apart})))


def disguised_tokens(text: str, kinds: np.ndarray) -> set[str]:
    """Tokens of a lower-case text that have more than one reading.

    ``kinds`` tells letters (1), stand-ins (2) and white space (3) from the rest.
    """
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0xFFFF)
    if len(codes) < 3:
        return {text}
    kind = kinds[codes]
    same = codes[1:] == codes[:-1]
    odd = np.concatenate([np.flatnonzero(kind[1:] + kind[:-1] * 4 == 6) + 1,
                          np.flatnonzero(kind[1:] + kind[:-1] * 4 == 9),
                          np.flatnonzero(same[1:] & same[:-1] & (kind[2:] == 1)),
                          np.flatnonzero((kind[1:-1] == 0) & (kind[2:] == 1) & (kind[:-2] == 1))])
    if not len(odd):
        return set()
    gaps = np.concatenate([[-1], np.flatnonzero(kind == 3), [len(codes)]])
    at = np.unique(np.searchsorted(gaps, odd))
    return {text[gaps[i - 1] + 1:gaps[i]] for i in at.tolist()}


def finder(model: np.ndarray, known: Collection[str]) -> Callable[[str], set[str]]:
    """A function that gives the terms of ``known`` that a whole text holds.

    Plain words have one reading and are found by one pass of an automaton over
    the text; only tokens with several readings are decoded.
    """
    terms = token_reader(model)
    kinds = np.zeros(0x10000, np.uint8)
    kinds[np.flatnonzero(_symbol_table())] = 1
    kinds[[ord(c) for c in LEET]] = 2
    kinds[[c for c in range(0x10000) if chr(c).isspace()]] = 3
    automaton = ahocorasick.Automaton()
    for term in known:
        automaton.add_word(term.rstrip("-"), len(term.rstrip("-")))
    automaton.make_automaton()

    def find(text: str | None) -> set[str]:
        text = (text or "").lower()
        found = set()
        for end, size in automaton.iter(text) if known else ():
            start = end - size + 1
            if not start or not text[start - 1].isalpha():
                whole = end + 1 == len(text) or not text[end + 1].isalpha()
                found.add(text[start:end + 1] + ("" if whole else "-"))
        tokens = disguised_tokens(text, kinds)
        if SPACED.search(text):
            tokens.update(m[0] for m in APART.finditer(text))
        return {t for t in chain(found, *map(terms, tokens)) if t in known}

    return find


def reliable_weights(labelled: DataFrame, model: np.ndarray, least: float = 1.0) -> dict[str, float]:
    """Terms that are reliably commoner in toxic texts, with the lower bound
    (two standard errors) of their log odds ratio.

    ``labelled`` has ``text`` and ``label``. Its bounded number of rows also bounds the
    terms, whatever the size of the corpus.
    """
    def start():
        terms = token_reader(model)
        return lambda text, label: ((t, label) for t in restore(text, terms))

    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    terms = (map_rows(labelled, ["text", "label"], "term string, label int", start)
             .groupBy("term").agg(F.sum("label").alias("p"), F.count("*").alias("n"))
             .where("p >= 2"))
    p, q = F.col("p") + 0.5, F.col("n") - F.col("p") + 0.5
    bound = F.log(p / (toxic + 1)) - F.log(q / (clean + 1)) - 2 * F.sqrt(1 / p + 1 / q)
    return {r["term"]: r["w"] for r in terms.select("term", bound.alias("w")).where(F.col("w") > least).collect()}


def evidence_reader(spark: SparkSession, model: np.ndarray, weights: dict[str, float]):
    """A function of a text column that sums up the evidence in each text:
    ``strongest``, the largest weight, and ``total``, the damped sum of all."""
    shared = spark.sparkContext.broadcast((model, weights))

    @F.pandas_udf("strongest double, total double")
    def read_evidence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, terms = shared.value
        find = finder(table, terms)
        for texts in batches:
            found = [sorted(terms[t] for t in find(text)) for text in texts]
            yield pd.DataFrame({"strongest": [f[-1] if f else 0.0 for f in found],
                                "total": [math.log1p(sum(f)) for f in found]}, dtype="float64")

    return read_evidence


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is set aside for testing, by a hash of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def toxicity_scorer(docs: DataFrame, labels: DataFrame,
                    max_labelled: int = 20_000) -> Callable[[str], Column]:
    """Learn to score texts: gives a function from a text column to its score, 0 to 1.

    The character model counts all texts. The classifier learns from at most
    ``max_labelled`` labelled documents outside the held-out fold, picked by a
    hash of their ids, so their ids may be broadcast.
    """
    model = trigram_model(count_trigrams(docs))
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    weights = reliable_weights(labelled, model)
    read_evidence = evidence_reader(docs.sparkSession, model, weights)

    to_vector = F.udf(lambda a, b: Vectors.dense(a, b), VectorUDT())
    rows = saved(labelled.select(read_evidence("text").alias("e"), "label").groupBy("e", "label")
            .agg(F.count("*").cast("double").alias("n"))
            .select(to_vector("e.strongest", "e.total").alias("features"), F.col("label").cast("double"), "n"))
    seen = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(seen) < 2:
        share = float(seen.get(1.0, 0) > 0) if seen else 0.5
        return lambda text: F.lit(share)
    fit = LogisticRegression(weightCol="n", regParam=1e-3, maxIter=50).fit(rows)
    a, b = (float(x) for x in fit.coefficients)

    def score(text: str) -> Column:
        e = read_evidence(text)
        return 1 / (1 + F.exp(-(e["strongest"] * a + e["total"] * b + float(fit.intercept))))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for each document."""
    score = toxicity_scorer(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, so that a corpus can drop abuse before training."""
    return score_toxicity(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
