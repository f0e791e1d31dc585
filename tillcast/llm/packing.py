"""Pack tokenized documents into training sequences with little padding.

Minimum bin slack: from a pool of pieces, each sequence takes the longest piece
and then the set of others that fills it closest to capacity. The set is found by
subset-sum dynamic programming on bit sets: bit ``t`` of a number tells whether
some choice of pieces adds up to ``t`` tokens. Walking the numbers backwards gives
how many pieces of each length to take. What slack remains is filled by cutting
one more piece, so only documents that must be cut are cut.

Each task packs the rows it reads: no row moves. A task's last tokens, fewer than
one sequence, become sequences whose lengths are powers of two, which need no
padding.

Defined cases: a null or empty text is a document of the end token alone; a text
longer than a sequence fills whole sequences first; repeated rows are packed as
often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import os
import struct
from collections import Counter, defaultdict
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

from tillcast.llm.common import as_batch, read

Piece = tuple[int, int, int, bytes]
"""Document id, tokens before the piece, tokens in the document, ids as bytes."""


class WordIds(dict):
    """Token ids of words between ASCII white space, as little-endian bytes.

    The tokenizer drops white space and lowers case, so words can be encoded alone;
    each is encoded once. ``most`` bounds the memory, not the words.
    """

    def __init__(self, definition: str, most: int = 600_000) -> None:
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.model = self.tokenizer.model
        self.marks = {c: self.encode(bytes([c])) for c in b".,;:!?"}

    def encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if word.isalpha() and word.islower():  # nothing to normalise or split: only merges are left
            ids = [t.id for t in self.model.tokenize(text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > self.most:
            self.clear()
        plain = word if b"<|" in word else word.lower()
        if plain and plain[-1] in self.marks and plain[-2:-1].isalpha():
            ids = self[plain[:-1]] + self.marks[plain[-1]]
        elif plain != word:
            ids = self[plain]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def texts(self, texts: pa.Array, size: int = 16 << 20) -> Iterator[bytes]:
        """Token ids of each text. Texts are taken up to ``size`` bytes at a time; in
        each such run every distinct word is looked up once."""
        texts = pc.fill_null(texts, "")
        run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
        for a, b in itertools.pairwise(cuts):
            words = pc.ascii_split_whitespace(texts.slice(a, b - a))
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
            ids = pa.array(map(self.__getitem__, distinct), pa.large_binary()).take(coded.indices)
            _, ends, data = ids.buffers()
            ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
            for start, end in itertools.pairwise(ends):
                yield data[start:end].to_pybytes()


@lru_cache(maxsize=1)
def _words(definition: str) -> WordIds:
    """One cache for all tasks of a worker."""
    return WordIds(definition)


def fill(lengths: Counter, room: int) -> Counter:
    """How many pieces of each length to take so that their sum comes closest to
    ``room`` without passing it."""
    mask, reach, layers = (1 << (room + 1)) - 1, 1, []
    for length, count in lengths.items():
        if length > room:
            continue
        count, k = min(count, room // length), 1
        while count:
            k = min(k, count)
            layers.append((length, k, reach))
            reach |= (reach << (length * k)) & mask
            count, k = count - k, k * 2
        if reach >> room & 1:
            break
    at, taken = reach.bit_length() - 1, Counter()
    for length, k, before in reversed(layers):
        if not before >> at & 1:
            taken[length] += k
            at -= length * k
    return taken


class Pool:
    """Pieces that wait for a sequence, by length."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.by_length = capacity, defaultdict(list)
        self.pieces = self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece[3]) // 4
        if n:
            self.by_length[n].append(piece)
            self.pieces += 1
            self.tokens += n

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.by_length[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def next_sequence(self) -> list[Piece]:
        """A full sequence, or the longest without padding from what is left."""
        size = min(self.capacity, 1 << (self.tokens.bit_length() - 1))
        first = max(self.by_length)
        out, room = [self.take(first)], size - first
        if room > 0:
            for length, count in fill(Counter({k: len(v) for k, v in self.by_length.items()}), room).items():
                out += [self.take(length) for _ in range(count)]
                room -= length * count
            if room:
                out.append(self.take(max(self.by_length)))
                room -= len(out[-1][3]) // 4
        if room < 0:
            doc, start, total, ids = out.pop()
            keep = len(ids) + 4 * room
            out.append((doc, start, total, ids[:keep]))
            self.add((doc, start + keep // 4, total, ids[keep:]))
        return out


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
         window: int = 256) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids`` (little-endian unsigned 32-bit).

    ``tokenizer`` is the path of a tokenizer that drops white space; ``capacity``
    must be a power of two. ``window`` pieces wait for a fitting sequence.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "ids binary")
    arrow = to_arrow_schema(T._parse_datatype_string(schema))
    full, end = capacity * 4, end_id.to_bytes(4, "little")

    def sequences(batches) -> Iterator[list[Piece]]:
        words, pool = _words(definition.value), Pool(capacity)
        for batch in batches:
            for doc, ids in zip(batch.column(0), words.texts(batch.column(1))):
                ids += end
                doc, total = doc.as_py(), len(ids) // 4
                whole = len(ids) // full * full
                for at in range(0, whole, full):
                    yield [(doc, at // 4, total, ids[at:at + full])]
                pool.add((doc, whole // 4, total, ids[whole:]))
                while pool.pieces > window and pool.tokens >= capacity:
                    yield pool.next_sequence()
        while pool.tokens:
            yield pool.next_sequence()

    def run(batches):
        base, rows, held = TaskContext.get().partitionId() << 40, [], 0
        for i, pieces in enumerate(sequences(batches)):
            offset = 0
            for doc, start, total, ids in pieces:
                rows.append((doc, start, len(ids) // 4, total, base + i, offset, ids))
                offset += len(ids) // 4
            held += offset
            if held > 1 << 21:
                yield as_batch(rows, arrow)
                rows, held = [], 0
        if rows:
            yield as_batch(rows, arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(docs, os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return packed_pieces(read(spark, source_dir, "documents"))
