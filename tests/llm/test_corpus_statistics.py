"""Collocations, source divergence and token files against brute force and round trips.
All texts are made up for the tests."""

import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import divergence, phrases, token_files
from tillcast.llm.token_files import PieceIds

DOCS = "doc_id long, text string, lang string, source string, n long, phrase string, term string, part int"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, *row, 1, "x", "y", 2) for i, row in enumerate(rows)], DOCS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["Ab", "ab", "b", "cd", "é", "É", "x-y", "zebra", "zebras", "zebrastripes", "q" * 300, "1a", "longest one"]
    ends = [" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; ", "\x0b", "!"]
    made = []
    for i in range(150):
        words = rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 60))
        made.append(("".join(w + rng.choice(ends) for w in words), rng.choice(["en", "en", "en", "de", None, "und"]),
                     rng.choice(["s1", "s2", "s3", "s4", None, ""])))
    made += [made[0]] * 40 + [(None, "en", "s1"), ("", "fr", "s1"), ("", "fr", "s2"), (" \n", None, None)]
    return made + [("zebra ab " * 5000, "en", "big")]


def best_phrases(rows, least, top):
    """Collocations by counting everything in memory."""
    counts, total = {}, Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(x) == 3 and len(phrase) == 2 and phrase in (x[:2], x[1:]) and n >= least and 100 * n >= 50 * a
                   for x, n in found.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]],
                                         found[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("shards", [1, 3, 4])
def test_collocations_equal_brute_force(spark, rows, shards):
    got = phrases.collocations(table(spark, rows), threshold=10, top=25, shards=shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got = [tuple(r) for r in got.collect()]
    want = best_phrases(rows, 10, 25)
    assert len(want) > 40 and sorted(got) == sorted(want)


def test_phrases_are_exact_when_all_share_places(spark, rows):
    """A tiny table of places makes every phrase count early and still exactly once."""
    few, _ = phrases.count_phrases(table(spark, rows), 3, 10, slots=1 << 15)
    many, _ = phrases.count_phrases(table(spark, rows), 3, 10)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))


def divergence_in_memory(rows, least, top):
    term, held, counts = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {}, {}
    for text, lang, source in rows:
        words = term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        held.setdefault(lang or "", Counter()).update(set(words))
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
    out = set()
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = {s: c for (la, s), c in counts.items() if la == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            terms = sorted((usual[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > usual[t])[:top]
            out |= {(lang, s, part, item.decode(), -value, rank) for part, found in (("pair", pairs), ("term", terms))
                    for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("source_block, term_block", [(256, 1024), (2, 2), (1, 1)])
def test_divergence_equals_brute_force(spark, rows, source_block, term_block):
    got = divergence.compare_sources(table(spark, rows), 12, 4, source_block, term_block)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    want = divergence_in_memory(rows, 12, 4)
    assert {r[0] for r in want} == {"en", "de", "und", "", "fr"} and sorted(got) == sorted(want)


def test_pieces_have_the_ids_of_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(12)
    texts = ["".join(rng.choices("ab A1'st  .,!?-\n\t\r\"é  \x1c»日<|", k=rng.randint(0, 25))) for _ in range(5000)]
    texts += ["", "It's <|endoftext|> x", "one.two, 3.5!?\r\n\r\n  'tis we'll."]
    ids, counts = PieceIds(definition, most=500).of(pa.array(texts, pa.large_string()))
    tokenizer, at = Tokenizer.from_str(definition), 0
    for text, n in zip(texts, counts.tolist(), strict=True):
        assert ids[at:at + n].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
        at += n


def test_ranks_of_every_length_survive():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        control, data = token_files.encode_ranks(ranks[:n])
        assert token_files.decode_ranks(np.frombuffer(control, "u1"), np.frombuffer(data, "u1"), n).tolist() == ranks[:n].tolist()


def test_token_files_give_back_every_document_in_order(spark, rows, scratch_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = table(spark, rows).withColumn("doc_id", F.when(F.col("doc_id") != 7, F.col("doc_id") - 3)).repartition(5)
    token_files.write_token_files(docs, path, f"{scratch_dir}/t", block_bytes=2000, blocks_per_file=2)
    held = {r["doc_id"]: bytes(r["ids"]) for r in token_files.read_token_files(spark, f"{scratch_dir}/t").collect()}
    index, at = {r["doc_id"]: r for r in token_files.token_index(spark, f"{scratch_dir}/t").collect()}, 0
    for i in [7, *(i for i in range(len(rows)) if i != 7)]:
        ids = [*tokenizer.encode(rows[i][0] or "", add_special_tokens=False).ids, 2]
        data, found = struct.pack(f"<{len(ids)}I", *ids), index[i - 3 if i != 7 else None]
        assert held[found["doc_id"]] == data
        assert (found["start"], found["n_tokens"], found["ids_crc32"]) == (at, len(ids), zlib.crc32(data))
        at += len(ids)


def test_empty_tables(spark, rows, scratch_dir):
    none = table(spark, rows).limit(0)
    assert phrases.collocations(none).count() == divergence.compare_sources(none).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(none, path, f"{scratch_dir}/t")
    assert token_files.token_index(spark, f"{scratch_dir}/t").count() == 0
