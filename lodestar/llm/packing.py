"""Packing of tokenised documents into training sequences of one length.

Documents are dealt out at random into groups, and each group is packed by itself by
first-fit decreasing: the longest document first, each into the first sequence with room
for it.  A tournament tree over the room left in each sequence finds that one in a few
steps.  Only documents longer than a sequence are cut, and a few that fill larger gaps.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lodestar.llm.texts import utf8

#: A piece of a document in a sequence: number of the document, first token, tokens.
Piece = tuple[int, int, int]


class Rooms:
    """Tournament tree over the room left in each sequence: a node has the larger room of the two below it."""

    def __init__(self, sequences: int, length: int):
        self.size = 1 << max(sequences - 1, 0).bit_length()
        self.most = [length] * (2 * self.size)

    def take(self, tokens: int) -> int:
        """The first sequence with room for so many tokens, which are taken from it."""
        most, at = self.most, 1
        while at < self.size:
            at *= 2
            if most[at] < tokens:
                at += 1
        found = at - self.size
        most[at] -= tokens
        while at > 1:
            at //= 2
            larger = max(most[2 * at], most[2 * at + 1])
            if most[at] == larger:
                break
            most[at] = larger
        return found


def pack(sizes: list[int], length: int, spare: int = 32) -> list[list[Piece]]:
    """Sequences of at most ``length`` tokens that hold all tokens of documents of these sizes.

    A document longer than a sequence is cut into whole sequences and a rest.  After
    first-fit decreasing, sequences that lack more than ``spare`` tokens are filled with
    pieces of the emptiest ones.  What is left of the last of these becomes sequences
    whose lengths are powers of two, which need no padding.
    """
    packed = [[(d, start, length)] for d, size in enumerate(sizes) for start in range(0, size - length + 1, length)]
    rests = sorted(((size % length, d) for d, size in enumerate(sizes) if size % length), key=lambda x: (-x[0], x[1]))
    rooms = Rooms(len(rests), length)
    open_: list[list[Piece]] = []
    for size, d in rests:
        at = rooms.take(size)
        if at == len(open_):
            open_.append([])
        open_[at].append((d, sizes[d] - size, size))
    gaps = {at: rooms.most[rooms.size + at] for at in range(len(open_))}
    order = sorted(gaps, key=gaps.get)
    last = len(order) - 1
    for i, at in enumerate(order):
        while gaps[at] > spare and i < last:
            giver = open_[order[last]]
            d, start, size = giver.pop()
            moved = min(size, gaps[at])
            open_[at].append((d, start + size - moved, moved))
            gaps[at] -= moved
            gaps[order[last]] += moved
            if moved < size:
                giver.append((d, start, size - moved))
            elif not giver:
                last -= 1
    if order and gaps[order[last]] > spare:
        packed += _powers_of_two(open_[order[last]])
        open_[order[last]] = []
    return packed + [pieces for pieces in open_ if pieces]


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces as sequences with powers of two as lengths, the largest first."""
    waiting, found = pieces[::-1], []
    left = sum(p[2] for p in pieces)
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        found.append([])
        while room:
            d, start, size = waiting.pop()
            taken = min(size, room)
            found[-1].append((d, start, taken))
            room -= taken
            if taken < size:
                waiting.append((d, start + taken, size - taken))
    return found


class WordTokenizer(dict):
    """Token ids by a tokenizer that drops white space and case; it holds each word's ids for later texts.

    A file of the ``tokenizers`` library describes it: a pattern splits the text, and byte
    pairs are merged in each part.  Strings of special tokens are ordinary text.  ``memory``
    bounds the words that are held; it changes the speed only.
    """

    #: White space, lower-case letters and digits, signs that often follow a word, all else.
    SPACE, LETTER, SIGN, OTHER = range(4)
    KINDS = np.full(256, OTHER, np.uint8)
    KINDS[list(b" \t\n\r\x0b\f")] = SPACE
    KINDS[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = LETTER
    KINDS[list(b".,;:!?")] = SIGN
    LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    #: ASCII and Latin letters have one form each, so there is nothing to normalise but case.
    PLAIN = regex.compile("[!-~\xaa-\u024f]+")
    #: Byte-level tokenizers show bytes that are no visible Latin-1 sign as the characters from 256 on.
    SHOWN = dict(zip([*range(33), *range(127, 161), 173], range(256, 324)))

    def __init__(self, description: str, memory: int = 1_200_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        steps = json.loads(description)["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(next(step["pattern"]["Regex"] for step in steps if step["type"] == "Split"))
        self.memory = memory

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.memory:
            self.clear()
        text = word.decode()
        lower = text.lower()
        if self.PLAIN.fullmatch(lower):
            ids = [token.id for part in self.parts.findall(lower)
                   for token in self.model.tokenize(part.encode().decode("latin-1").translate(self.SHOWN))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text; a word that is frequent in these texts is looked up once.

        The tokenizer parts letters and digits from signs anyway, so a word may end before a sign.
        """
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        signs = self.LOWER[np.frombuffer(b"".join(texts), np.uint8)]
        kind = self.KINDS[signs]
        before = np.empty(len(kind) + 1, np.uint8)
        before[0], before[1:] = self.SPACE, kind
        before[ends] = self.SPACE
        before = before[:-1]
        visible = kind != self.SPACE
        first = visible & ((before == self.SPACE) | (before == self.LETTER) & (kind == self.SIGN))
        signs = signs[visible]
        offsets = np.append(np.flatnonzero(first[visible]), len(signs)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(signs)]).dictionary_encode()
        known = [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        size = np.array([len(ids) // 4 for ids in known], np.int32)
        word = words.indices.to_numpy()
        sizes = size[word]
        stops = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        # The place of each id among those of the different words.
        place = np.repeat((np.cumsum(size, dtype=np.int32) - size)[word] - stops[:-1], sizes) + np.arange(stops[-1], dtype=np.int32)
        ids = np.frombuffer(b"".join(known), "<u4")[place].tobytes()
        cuts = [4 * stop for stop in stops[np.searchsorted(np.flatnonzero(first), ends)].tolist()]
        return [ids[start:stop] for start, stop in zip([0, *cuts], cuts)]


#: Tokenizers by description: a worker keeps its words from task to task.
_TOKENIZERS: dict[str, WordTokenizer] = {}


def pack_documents(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 4096, end_id: int = 2,
                   spare: int = 16, group_bytes: int = 1 << 22, seed: int = 1) -> DataFrame:
    """Tokenise documents, each closed by ``end_id``, and pack them into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a file that ``WordTokenizer`` reads.  Returns one row per
    piece of a document: ``key``, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  A sequence is to be padded to ``length`` unless it has a
    power of two; it lacks at most ``spare`` tokens.

    A null or empty text has the closing id only.  Repeated rows are documents of their own
    and null is a key like any other; an empty table gives no row.  Groups have about
    ``group_bytes`` bytes of text and depend on key and seed, so reruns agree.  A task holds
    one group at a time, and one with far more, as of a key repeated very often, in parts.
    """
    rows = df.select(F.col(key).alias("document"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    with open(tokenizer, encoding="utf-8") as file:
        description = df.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    token_schema = f"document {kind}, ids binary"
    tokens_arrow = to_arrow_schema(StructType.fromDDL(token_schema))
    schema = f"document {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _TOKENIZERS.get(description.value)
        if coder is None:
            _TOKENIZERS.clear()
            coder = _TOKENIZERS[description.value] = WordTokenizer(description.value)
        for batch in batches:
            step = max(1, batch.num_rows * group_bytes // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                ids = [t + end for t in coder.encode_all(utf8(some.column(1)))]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, pa.binary())], schema=tokens_arrow)

    def place(documents: list[tuple[object, bytes]], first: int) -> tuple[int, pa.RecordBatch]:
        """The number of sequences, and their pieces."""
        packed = pack([len(ids) // 4 for _, ids in documents], length, spare)
        found = []
        for number, pieces in enumerate(packed, first):
            offset = 0
            for d, start, size in pieces:
                document, ids = documents[d]
                found.append((document, start, size, ids[4 * start:4 * (start + size)], len(ids) // 4, number, offset))
                offset += size
        return len(packed), pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, number, held, size = None, 0, [], 0
        for batch in batches:
            for own, document, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (own != group or size > 8 * group_bytes):
                    n, pieces = place(held, number)
                    yield pieces
                    number, held, size = number + n, [], 0
                if own != group:
                    group, number = own, own << 32
                held.append((document, ids))
                size += len(ids)
        if held:
            yield place(held, number)[1]

    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    draw = F.xxhash64(F.lit(seed), "document")
    dealt = (rows.mapInArrow(encode, token_schema)
             .select(F.pmod(draw, F.lit(-(-total // group_bytes) or 1)).alias("group"), "document", "ids")
             .repartition("group").sortWithinPartitions("group", draw, "ids"))
    return dealt.mapInArrow(fill, schema).withColumnRenamed("document", key)
