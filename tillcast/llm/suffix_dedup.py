"""Remove long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere
else, in another document or in the same one. Strings are compared in suffix arrays
of shards:

1. Every string has an anchor: the smallest hash among the shorter strings inside
   it. Equal strings have equal anchors, so text whose anchor occurs once needs no
   comparison, and strings with one anchor meet in one shard.
2. Each shard sorts its suffixes by Larsson-Sadakane refinement: order by the first
   bytes, then repeatedly order what is still tied by the rank of the suffix further
   on, doubling the distance. Kasai's method gives the common prefixes of neighbours.
3. An anchor that too much text shares has several shards. Each writes digests of its
   distinct strings in order, and binary search in the merged digests finds those
   that other shards hold too.

Documents with equal texts are represented by one of them.

Defined cases: null text is empty; texts shorter than ``length`` lose nothing;
repeated rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_rows, read, staged

#: Bytes of the strings whose hashes are anchors.
GRAM = 100
#: Bytes of text that one suffix array covers, and that one shard of an anchor gets.
BLOCK, SHARD = 1 << 20, 1 << 19
#: String starts in one piece of text at most.
PIECE = 496
BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def gram_hashes(data: np.ndarray, powers: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """A mixed hash of the ``GRAM`` bytes from each position on."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + 1) * powers[:len(data)])])
    h = (sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours: running minima from both ends of
    blocks of that width cover every window with two values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def anchor_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of ``n`` string starts from ``start`` on with a common ``anchor``, per
    document; ``many`` tells whether the anchor occurs repeatedly in the document."""
    span = length - GRAM + 1

    def flush(ids: list[int], texts: list[bytes], tables: list) -> pa.RecordBatch | None:
        data = np.frombuffer(b"".join(texts), np.uint8)
        if len(tables[0]) <= len(data):
            tables[:] = [_powers(len(data), BASE), _powers(len(data), pow(BASE, -1, 1 << 64))]
        hashes = gram_hashes(data, *tables)
        anchors = window_minima(hashes, span)
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        ends = np.cumsum(sizes)
        starts = np.flatnonzero(np.arange(len(anchors)) + length <= ends[owner[:len(anchors)]])
        value, doc = anchors[starts], owner[starts]
        first = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])]))
        counts = np.diff(np.append(first, len(starts)))
        value, doc, start = value[first], doc[first], starts[first]

        # Places where a document's anchors occur; a small table rules most others out.
        known = np.unique(value)
        table = np.zeros(1 << 20, bool)
        table[known & np.uint64((1 << 20) - 1)] = True
        at = np.flatnonzero(table[hashes & np.uint64((1 << 20) - 1)])
        found = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        same = known[found] == hashes[at]
        pairs, times = np.unique(owner[at[same]] * len(known) + found[same], return_counts=True)
        many = np.isin(doc * len(known) + np.searchsorted(known, value), pairs[times > 1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids)[doc]), pa.array(value.view(np.int64)),
             pa.array(start - (ends - sizes)[doc]), pa.array(counts.astype(np.int64)), pa.array(many)],
            ["doc_id", "anchor", "start", "n", "many"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(0, np.uint64)] * 2
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = (text.as_py() or "").encode("utf-8", "replace")
                if len(text) >= length:
                    ids.append(doc_id.as_py())
                    texts.append(text)
                    held += len(text)
                if held > BLOCK:
                    yield flush(ids, texts, tables)
                    ids, texts, held = [], [], 0
        if texts:
            yield flush(ids, texts, tables)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, anchor long, start long, n long, many boolean")


def suffix_ranks(keys: np.ndarray, ends: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Ranks of all suffixes, each up to the end of its piece in ``ends``; equal
    suffixes share the rank of the first. ``keys`` order them by ``width`` symbols,
    and no piece is longer than ``depth``."""
    n = len(keys)
    order = np.argsort(keys)
    ordered = keys[order]
    index = np.arange(n)
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, index, 0)) + 1
    tied = order[~(fresh & np.append(fresh[1:], True))]
    bits = int(n + 1).bit_length()
    while width < depth and len(tied):
        ahead = tied + width
        pair = rank[tied] << bits | np.where(ahead < ends[tied], rank[np.minimum(ahead, n)], 0)
        if 3 * bits <= 63:
            packed = np.sort(pair << bits | tied)
            pair, tied = packed >> bits, packed & ((1 << bits) - 1)
        else:
            order = np.argsort(pair)
            pair, tied = pair[order], tied[order]
        index = np.arange(len(tied))
        group = pair >> bits
        old = np.concatenate([[True], group[1:] != group[:-1]])
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[tied] = group + (np.maximum.accumulate(np.where(new, index, 0))
                              - np.maximum.accumulate(np.where(old, index, 0)))
        tied = tied[~(new & np.append(new[1:], True))]
        width *= 2
    return rank[:n]


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the string starts of all pieces, one after another: whether the string
    occurs again in the pieces, and whether it is the first of its equals in suffix
    order. Also where each piece's starts begin."""
    sizes = np.array([len(p) for p in pieces])
    counts = sizes - length + 1
    # Symbols are bytes plus one; a zero ends each piece, so no match crosses it.
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    text[begins + sizes] = 0
    width, n = 7, len(text)
    padded = np.concatenate([text, np.zeros(width, np.int64)])
    keys, open_ = np.zeros(n, np.int64), np.ones(n, bool)
    for i in range(width):
        keys = keys << 9 | np.where(open_, padded[i:i + n], 0)
        open_ &= padded[i:i + n] > 0
    # Suffixes that are equal up to their ends stay in the order of their pieces, as if
    # each piece ended in a symbol of its own.
    ranks = suffix_ranks(keys, np.repeat(begins + sizes, sizes + 1), width, int(sizes.max()))
    suffixes = np.argsort(ranks, kind="stable")
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]

    # Kasai: the next suffix of a piece shares at least one symbol less with its
    # neighbour than this one. All pieces take their steps at once.
    common, shared = np.zeros(n, np.int64), np.zeros(len(pieces), np.int64)
    live = np.argsort(-counts, kind="stable")
    ordered = counts[live]
    for step in range(int(counts.max())):
        live = live[:np.searchsorted(-ordered[:len(live)], -step)]
        at = begins[live] + step
        near = before[at]
        h = np.maximum(shared[live] - 1, 0)
        h[near < 0] = 0
        going = np.flatnonzero((near >= 0) & (h < length))
        while len(going):
            a, b = at[going] + h[going], near[going] + h[going]
            inside = np.maximum(a, b) < n
            equal = inside & (keys[np.minimum(a, n - 1)] == keys[np.minimum(b, n - 1)])
            h[going[equal]] += width
            last = going[~equal & inside]
            for _ in range(width):
                a, b = at[last] + h[last], near[last] + h[last]
                last = last[text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)]]
                h[last] += 1
            going = going[equal]
            going = going[h[going] < length]
        shared[live] = common[at] = np.minimum(h, length)
    again = common >= length
    leader = ~again
    again[before[again]] = True
    own = np.repeat(begins - np.concatenate([[0], np.cumsum(counts)])[:-1], counts) + np.arange(counts.sum())
    return again[own], leader[own], np.concatenate([[0], np.cumsum(counts)])


def _spans(doc_id: int, starts: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Stretches covered by the strings at ``starts`` (ascending)."""
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > 1) + 1
        for part in np.split(starts, cuts):
            yield doc_id, int(part[0]), int(part[-1]) + length


def shard_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated stretches ``doc_id``, ``begin``, ``end`` found within shards; and for
    anchors with several shards, the digests of each shard's distinct strings."""
    schema = ("doc_id long, begin long, end long, anchor long, slot int, digests binary, "
              "docs array<long>, starts array<long>")

    def block(rows: list[tuple]) -> Iterator[tuple]:
        # Near-copies give many equal pieces: all their strings repeat, and one piece
        # stands for them in the suffix array.
        numbers: dict[bytes, int] = {}
        piece = [numbers.setdefault(r[5], len(numbers)) for r in rows]
        times = np.bincount(piece)
        again, leader, offsets = repeated_starts(list(numbers), length)
        again |= np.repeat(times > 1, np.diff(offsets))
        split: dict[tuple, list] = {}
        for (anchor, shard, shards, doc_id, start, data), p in zip(rows, piece):
            a, b = offsets[p], offsets[p + 1]
            for span in _spans(doc_id, np.flatnonzero(again[a:b]) + start, length):
                yield *span, None, None, None, None, None
            if shards > 1 and times[p]:
                times[p] = 0
                for i in np.flatnonzero(leader[a:b]).tolist():
                    digest = hashlib.blake2b(data[i:i + length], digest_size=16).digest()
                    split.setdefault((anchor, zlib.crc32(digest) % shards), []).append((digest, doc_id, start + i))
        for (anchor, slot), found in split.items():
            digests, docs, starts = zip(*sorted(found))
            yield None, None, None, anchor, slot, b"".join(digests), docs, starts

    def start():
        held, size = [], 0

        def one(*row):
            nonlocal held, size
            if row[0] is None:  # the end of the task's rows
                if held:
                    yield from block(held)
                return
            if size > BLOCK // 2 and row[:2] != held[-1][:2]:
                yield from block(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
        return one

    return map_rows(pieces, ["anchor", "shard", "shards", "doc_id", "start", "data"], schema, start, finish=True)


def merged_spans(digests: DataFrame, length: int) -> DataFrame:
    """Strings that several shards of one anchor hold, found by binary search in
    the merged digests of all shards."""
    def one(lists, docs, starts):
        merged = np.sort(np.concatenate([np.frombuffer(d, "S16") for d in lists]))
        for digest, owners, places in zip(lists, docs, starts):
            mine = np.frombuffer(digest, "S16")
            hits = np.searchsorted(merged, mine, "right") - np.searchsorted(merged, mine) > 1
            found = sorted((owners[i], places[i]) for i in np.flatnonzero(hits).tolist())
            owned: dict[int, list[int]] = {}
            for owner, place in found:
                owned.setdefault(owner, []).append(place)
            for owner, mine in owned.items():
                yield from _spans(owner, np.array(mine), length)

    slots = digests.groupBy("anchor", "slot").agg(
        F.collect_list(F.struct("digests", "docs", "starts")).alias("x"))
    return map_rows(slots.select("x.digests", "x.docs", "x.starts"), ["digests", "docs", "starts"],
                    "doc_id long, begin long, end long", lambda: one)


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """All stretches ``begin`` to ``end`` (bytes) of each document that repeat."""
    texts = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
                        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size"))
    sizes = texts.select("doc_id", "digest", "size").where(F.col("size") >= length)
    classes = sizes.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copied = sizes.join(classes.where("copies > 1"), "digest").select(
        "doc_id", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))

    runs = staged(anchor_runs(docs, length).join(
        classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id"))
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("runs"), F.max("many").alias("many"),
                                          F.sum(F.col("n") + length).alias("bytes"))
               .where("runs > 1 OR many")
               .select("anchor", F.ceil(F.col("bytes") / SHARD).cast("int").alias("shards")))
    chosen = (runs.join(anchors, "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "shards", "start", "n")).alias("runs")))

    def cut(doc_id, text, runs):
        data = text.encode("utf-8", "replace")
        for run in runs:
            for at in range(run["start"], run["start"] + run["n"], PIECE):
                stop = min(at + PIECE, run["start"] + run["n"]) + length - 1
                shard = zlib.crc32(b"%d:%d" % (doc_id, at)) % run["shards"]
                yield run["anchor"], shard, run["shards"], doc_id, at, data[at:stop]

    pieces = map_rows(texts.join(chosen.hint("shuffle_hash"), "doc_id"), ["doc_id", "text", "runs"],
                      "anchor long, shard int, shards int, doc_id long, start long, data binary", lambda: cut)
    found = staged(shard_spans(
        pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard"), length))
    return (found.where("doc_id IS NOT NULL").select("doc_id", "begin", "end")
            .union(merged_spans(found.where("anchor IS NOT NULL"), length)).union(copied))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))

    def one(doc_id, text, spans):
        data = (text or "").encode("utf-8", "replace")
        kept, at, runs, removed = [], 0, 0, 0
        for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
            if begin > at or not runs:
                kept.append(data[at:begin])
                runs, at = runs + 1, begin
            if end > at:
                removed, at = removed + end - at, end
        kept.append(data[at:])
        yield doc_id, len(data), removed, runs, b"".join(kept)

    return map_rows(docs.select("doc_id", "text").join(spans.hint("shuffle_hash"), "doc_id", "left"),
                    ["doc_id", "text", "spans"],
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", lambda: one)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is left without text that repeats in the corpus."""
    return remove_repeats(read(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
