"""Tokenized documents in compact binary files.

A file is a series of blocks, each of whole documents. A block numbers its token ids
anew by falling frequency, so that most fit into one byte, and writes these ranks in one
to four bytes each. Control bytes, kept apart from the data, tell the lengths of four
ranks each; a table lookup turns them into positions, so a block is decoded without a
step per id. As each block has its own ranks, documents are tokenized once and no count
over all of them must come first. All numbers are little-endian:

    bytes 0-3    "TKB1"
    4-7          number of documents
    8-15         number of ids in them
    16-23        number of distinct ids
    24-31        number of data bytes
    32-39        number of the block's part; parts follow each other in document order
    40-47        ids of the part before this block
    then         the documents' own ids, signed 64-bit; the number of token ids of each,
                 64-bit; the distinct ids by rank, 32-bit; control bytes; data bytes;
                 a line feed

Blocks are written by Spark's text writer, which copies bytes as they are, so failed
and repeated tasks leave no partial files.

Defined cases: a null or empty text has only the end id; a text of any length lies in
one block; repeated rows are written as often as they occur; rows without an id come
first and read back without one; an empty table gives no blocks.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tillcast.config import checkpoint_dir
from tillcast.llm.common import read, staged
from tillcast.llm.word_runs import text_runs

HEAD = "<4sIQQQQQ"
NO_ID = -(1 << 63)
#: For each control byte, the lengths of its four ids.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1

ALNUM, STOP, BLANK, OTHER_SPACE, SUSPECT = range(1, 6)
KINDS = bytearray(256)
for kind, members in [(ALNUM, bytes(b for b in range(128) if chr(b).isalnum())), (STOP, b".,;:!?"), (BLANK, b" "),
                      (OTHER_SPACE, b"\t\n\x0b\x0c\r"), (SUSPECT, b"<\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")]:
    for member in members:
        KINDS[member] = kind
#: Texts with other white space, or with a special token, are encoded whole. All of it
#: begins with a suspect byte.
UNUSUAL = (r"<\||[\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

#: The letters that byte-level tokenizers write for bytes: printable ones stand for
#: themselves, the others are numbered from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTER_OF_BYTE = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512)))


class PieceIds:
    """Token ids of pieces of text, each encoded once.

    A byte-level tokenizer never joins a word with white space before it, but for one
    blank, nor with a stop after it. Texts are cut there, and each distinct piece is
    looked up. ``most`` bounds the memory, not the pieces.
    """

    def __init__(self, definition: str, most: int = 600_000) -> None:
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.model, self.known, self.older = self.tokenizer.model, {}, {}

    def encode(self, piece: bytes) -> bytes:
        text = piece.decode("utf-8")
        if text.removeprefix(" ").isalpha():  # one word: only merges are left
            letters = text.replace(" ", "\u0120") if piece.isascii() else piece.decode("latin-1").translate(LETTER_OF_BYTE)
            ids = [t.id for t in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def look_up(self, piece: bytes) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.known[piece] = self.older.get(piece) or self.encode(piece)
        return ids

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, and how many each text has."""
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        kind = np.frombuffer(data.tobytes().translate(KINDS), np.uint8)
        space = (kind == BLANK) | (kind == OTHER_SPACE)
        last = np.zeros(len(data), bool)  # white space right before a word
        last[:-1] = space[:-1] & ~space[1:]
        ends = offsets[1:][offsets[1:] > offsets[:-1]]
        last[ends - 1] = False
        cut = last.copy()
        cut[1:] |= space[1:] & ~space[:-1] | (kind[1:] == STOP) & (kind[:-1] == ALNUM) | last[:-1] & (kind[:-1] != BLANK)
        suspect = np.unique(np.searchsorted(offsets, np.flatnonzero(kind == SUSPECT), "right") - 1)
        unusual = pc.match_substring_regex(texts.take(pa.array(suspect)), UNUSUAL)
        for i in suspect[unusual.to_numpy(zero_copy_only=False)]:
            cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        at = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        if len(self.known) > self.most // 2:
            self.known, self.older = {}, self.known  # pieces still in use move over
        ids = pa.array(map(self.look_up, coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4
        counts = np.diff(ends[np.searchsorted(at, offsets)])
        return np.frombuffer(ids.buffers()[2] or b"", "<u4", ends[-1]), counts


@lru_cache(maxsize=1)
def _pieces(definition: str) -> PieceIds:
    """One cache for all tasks of a worker."""
    return PieceIds(definition)


def with_ends(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with the end id after each document, and the new counts."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of some ranks."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    four = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    return (four << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids``, most frequent first, and the rank of each of ``ids``."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[order] = np.arange(len(order))
    return order, ranks[ids]


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ranks behind control and data bytes."""
    lengths = LENGTHS[control].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    ranks = data[starts].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(lengths > i)
        ranks[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, block_bytes: int = 16 << 20,
                      blocks_per_file: int = 4) -> None:
    """Write the token ids of ``docs`` (whole-number ``doc_id``, ``text``) to ``folder``, in
    ascending order of ``doc_id``.

    ``tokenizer`` is the path of a byte-level tokenizer.
    """
    sc = docs.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as f:
        definition = sc.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_runs(batch.column(1), block_bytes):
                ids, counts = with_ends(*_pieces(definition.value).of(texts), end_id)
                distinct, ranks = by_frequency(ids)
                control, data = encode_ranks(ranks)
                docs = pc.fill_null(batch.column(0).slice(first, len(texts)), NO_ID).to_numpy()
                head = struct.pack(HEAD, b"TKB1", len(docs), len(ids), len(distinct), len(data), part, before)
                before += len(ids)
                block = b"".join([head, docs.astype("<i8").tobytes(), counts.astype("<i8").tobytes(),
                                  distinct.astype("<u4").tobytes(), control, data])
                yield pa.RecordBatch.from_arrays([pa.array([block])], names=["value"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", blocks_per_file).text(folder))


def read_blocks(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Part, ids of the part before the block, documents, their counts and token ids of each block."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        magic, docs, count, distinct, size, part, before = struct.unpack_from(HEAD, content, at)
        if magic != b"TKB1":
            raise ValueError(f"no block at byte {at}")
        at += struct.calcsize(HEAD)
        names, counts, by_rank = take("<i8", docs), take("<i8", docs), take("<u4", distinct)
        control, data = take("u1", -(-count // 4)), take("u1", size)
        at += 1
        yield part, before, names, counts, by_rank[decode_ranks(control, data, count)]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document in ``folder``: ``doc_id``, ``part``, ``before`` (ids of the part before
    it), ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit)."""
    schema = "doc_id long, part long, before long, n_tokens long, ids_crc32 long, ids binary"
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for part, before, names, counts, found in read_blocks(content.as_py()):
                    data = found.tobytes()
                    ends = np.cumsum(counts)
                    ids = [data[4 * (end - n):4 * end] for n, end in zip(counts.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_ID), pa.array(np.full(len(names), part)), pa.array(before + ends - counts),
                         pa.array(counts), pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        schema=arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(documents, schema)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of each document in the files of ``folder``."""
    found = staged(read_token_files(spark, folder).drop("ids"))
    # One row for each task that wrote: the scheduler keeps more about it than this.
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, at = [], 0
    for r in parts:
        starts.append((r["part"], at))
        at += r["n"]
    offsets = spark.createDataFrame(starts, "part long, offset long")
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read(spark, source_dir, "documents"), tokenizer, folder)
    return token_index(spark, folder)
