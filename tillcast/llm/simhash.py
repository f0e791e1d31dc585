"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``distance`` bits are found by the general
pigeonhole principle. The 64 bits are dealt into groups so that correlated bits
share a group; each group ``i`` gets its own threshold ``t_i`` with
``sum(t_i) = distance - groups + 1``. Two fingerprints within ``distance`` must
then differ in at most ``t_i`` bits in some group (a threshold of -1 leaves a
group out). Dynamic programming picks the thresholds with the fewest estimated
candidates. Candidates are probed by group value and verified on all bits.

Texts with equal fingerprints are one node of the graph, so copies cost nothing
however many there are. A group value shared by more fingerprints than a task
should compare is resolved by one-flip neighbours instead: two fingerprints lie
within two bits exactly if they share a value one flip away, and such a value is
shared by at most 65 fingerprints.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_rows, read, saved
from tillcast.llm.components import connected_components

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    Words end at ASCII white space; A-Z count as a-z. A text with fewer words than
    a shingle is one shingle; a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - width].tolist(), ends[width:].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint of the whole text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, ["doc_id", "text"], f"doc_id {kind}, fp long",
                    lambda: lambda doc_id, text: [(doc_id, fingerprint(text, shingle))])


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have each pair of bits set."""
    def run(batches):
        total = np.zeros((BITS + 1, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(0, len(values), 1 << 16):
                part = np.ascontiguousarray(values[i:i + (1 << 16)])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little").astype(np.float32)
                total[:BITS] += (bits.T @ bits).astype(np.int64)
                total[BITS, 0] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["cell", "n"])

    cells = fps.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    out = np.zeros((BITS + 1) * BITS)
    for cell, n in cells.collect():
        out[cell] = n
    out = out.reshape(BITS + 1, BITS)
    return int(out[BITS, 0]), out[:BITS]


def group_bits(n: int, together: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into groups of about equal size, correlated bits together:
    the bits left over for the other groups then tell texts apart better."""
    mean = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    correlation = np.abs((together / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(correlation, 0)
    left, out = set(range(BITS)), []
    for size in [len(x) for x in np.array_split(np.arange(BITS), groups)]:
        rest = sorted(left)
        group = [max(rest, key=lambda b: correlation[b, rest].sum())]
        left.remove(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b: correlation[b, group].sum())
            group.append(best)
            left.remove(best)
        out.append(sorted(group))
    return out


def group_value(fp, bits: list[int]):
    """The bits of one group, others cleared."""
    mask = sum(1 << b for b in bits)
    return fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def allocate_thresholds(candidates: list[dict[int, float]], total: int) -> list[int]:
    """Thresholds that add up to ``total`` with the fewest candidates.

    ``candidates[i][t]`` estimates the candidates of group ``i`` at threshold ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in candidates:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, c in costs.items():
                if spent + t not in following or cost + c < following[spent + t][0]:
                    following[spent + t] = (cost + c, [*chosen, t])
        best = following
    return best[total][1]


def plan_probes(fps: DataFrame, distance: int, groups: int) -> list[tuple[list[int], int]]:
    """The groups of bits to probe and the threshold of each."""
    n, together = bit_statistics(fps)
    parts = group_bits(n, together, groups)
    share = np.diag(together) / max(n, 1)
    agree = np.maximum(share ** 2 + (1 - share) ** 2, 1e-6)
    values = fps.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("g"), group_value(F.col("fp"), p).alias("v")) for i, p in enumerate(parts)
    ])).alias("x")).select("x.*")
    equal = {r["g"]: float(r["pairs"]) for r in values.groupBy("g", "v").agg(F.count("*").alias("c"))
             .groupBy("g").agg(F.sum(F.col("c").cast("double") * F.col("c")).alias("pairs")).collect()}
    estimates = []
    for i, bits in enumerate(parts):
        cost, odds = {-1: 0.0, 0: equal.get(i, 0.0)}, (1 - agree[bits]) / agree[bits]
        ways = 1.0
        for t in range(1, distance + 1):
            ways = ways * odds.sum() / t
            # Each further flip multiplies the values to look up.
            cost[t] = cost[t - 1] + equal.get(i, 0.0) * ways + n * len(bits) ** t
        estimates.append(cost)
    chosen = allocate_thresholds(estimates, distance - groups + 1)
    return [(bits, t) for bits, t in zip(parts, chosen) if t >= 0]


def _flips(bits: list[int], most: int) -> list[int]:
    out = []
    for k in range(most + 1):
        for chosen in itertools.combinations(bits, k):
            value = sum(1 << b for b in chosen)
            out.append(value - (1 << 64) if value >> 63 else value)
    return out


def _links_within(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all members within ``distance`` of each other, one for
    each member that is not the smallest of its class."""
    members = np.unique(members)
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= distance
    label = np.arange(len(members))
    while True:
        least = np.where(near, label[None, :], len(members)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(members)))
    signed = members.view(np.int64)
    return list(zip(signed[moved].tolist(), signed[label[moved]].tolist()))


def near_links(fps: DataFrame, distance: int = 2, groups: int = 3, most_compared: int = 1000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within
    ``distance`` bits (at most 2) of each other, directly or through others."""
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2: larger distances need other neighbourhoods")
    probes = plan_probes(fps, distance, groups)
    keys = [F.struct(F.lit(i).alias("g"), value.alias("v"))
            for i, (bits, t) in enumerate(probes)
            for flip in _flips(bits, t)
            for value in [group_value(F.col("fp"), bits).bitwiseXOR(F.lit(flip))]]
    probed = fps.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.g", "k.v")
    sizes = probed.groupBy("g", "v").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(probed.join(sizes, ["g", "v"]))

    def start():
        return lambda members: _links_within(np.array(members, np.int64).view(np.uint64), distance)

    few = shared.where(F.col("n") <= most_compared).groupBy("g", "v").agg(F.collect_list("fp").alias("m"))
    links = map_rows(few, ["m"], "a long, b long", start)

    # Exact for values shared by many: fingerprints within two bits share a value one flip away.
    reach = _flips(list(range(BITS)), 1) if distance else [0]
    many = shared.where(F.col("n") > most_compared).select("fp").distinct()
    near = many.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(x)) for x in reach])).alias("t"))
    if distance == 1:
        near = near.join(many.select(F.col("fp").alias("t")), "t", "left_semi")
    met = near.groupBy("t").agg(F.collect_list("fp").alias("m")).where(F.size("m") > 1)
    spokes = met.select(F.explode("m").alias("a"), F.array_min("m").alias("b")).where("a <> b")
    return links.union(spokes).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links of at most ``distance`` bits.

    Null and empty texts share the fingerprint zero and are linked like any other.
    Repeated rows stay; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle))
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(nodes.select("fp"), distance))
    placed = nodes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(least, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-copies among all documents, so that training sees each text once."""
    return near_duplicate_groups(read(spark, source_dir, "documents"))
