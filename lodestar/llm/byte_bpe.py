"""Byte-level BPE: token ids of whole texts and back.

Each match of the split pattern (a pre-token) is merged by itself, lowest merge
rank first.  Pairs wait in a queue ordered by rank: a bucket per rank holds the
positions, in a linked list of parts, where such a pair starts, and a two-level
bitmap marks the ranks that have positions, so two find-first-set steps find the
next one.  A pair that a merge has changed stays in its bucket and is skipped
when it comes up.  All pre-tokens that a batch of texts needs share one list and
one queue, and a bucket is merged as one array.  The work grows with the number
of merges, so a pre-token of a million bytes is no problem.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import append, struct_array, utf8

#: Contractions, words, numbers, other signs (each with the space before it) and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also the ids, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Arrays of positions by merge rank, taken lowest rank first."""

    def __init__(self):
        self.filled = 0                      # bit g: some rank of group g has positions
        self.groups: dict[int, int] = {}     # bit r of group g: rank 256 * g + r has positions
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]][:len(ranks)]).tolist()
        for rank, a, b in zip(ranks[starts].tolist(), starts, starts[1:] + [len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[a:b]]
                self.groups[rank >> 8] = self.groups.get(rank >> 8, 0) | 1 << (rank & 255)
                self.filled |= 1 << (rank >> 8)
            else:
                bucket.append(positions[a:b])

    def pop(self) -> tuple[int, np.ndarray]:
        group = (self.filled & -self.filled).bit_length() - 1
        ranks = self.groups[group]
        rank = group << 8 | (ranks & -ranks).bit_length() - 1
        self.groups[group] = ranks = ranks & ranks - 1
        if not ranks:
            self.filled &= self.filled - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class ByteBpe:
    """Encoder and decoder for one set of ranks.

    ``memory`` bounds how many words keep their ids for later texts; the memory
    is emptied when full.  Texts are encoded in groups of about ``group_chars``
    characters.  Both change the speed and the memory used only.
    """

    GAP = 1 << 20  # stands between pre-tokens, pairs with nothing

    def __init__(self, ranks: dict[bytes, int], memory: int = 200_000, group_chars: int = 2_000_000):
        self.ranks, self.memory, self.group_chars = ranks, memory, group_chars
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.words: dict[str, bytes] = {}    # ids of a word and the space before it
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((ranks[t[:i]] << 21 | ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pair_keys, self.pair_ranks = np.array(pairs or [(-1, -1)], dtype=np.int64).T.copy()
        # Ranks whose token can open or close a pair of lower rank: their merges go one at a time.
        parts = np.r_[self.pair_keys >> 21, self.pair_keys & (1 << 21) - 1]
        self.reopening = set(parts[np.tile(self.pair_ranks, 2) < parts].tolist())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        ids, start, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= self.group_chars or i == len(texts) - 1:
                ids += self._encode(texts[start:i + 1])
                start, size = i + 1, 0
        return ids

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Encode one group of texts.

        No match of the split pattern goes on from another character to a space,
        so a text may be cut before each single space and its words looked up.
        Texts with longer runs of white space are split as a whole.
        """
        if len(self.words) > self.memory:
            self.words.clear()
        new: set[str] = set()
        for text in texts:
            new.update(set(text.split(" ")).difference(self.words))
        plain = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        odd = new.difference(plain)
        whole = [i for i, text in enumerate(texts) if odd and not odd.isdisjoint(text.split(" "))]
        rest = sorted(set(range(len(texts))).difference(whole))
        split = [self.split(" " + word) for word in plain]
        split += [self.split(texts[i].partition(" ")[0]) for i in rest]
        split += [self.split(texts[i]) for i in whole]
        pieces = list(set().union(*split))
        known = dict(zip(pieces, self.merge([piece.encode() for piece in pieces])))
        packed = [b"".join(map(known.__getitem__, parts)) for parts in split]
        self.words.update(zip(plain, packed))
        out = dict(zip(whole, packed[len(plain) + len(rest):]))
        for i, first in zip(rest, packed[len(plain):]):
            out[i] = first + b"".join(map(self.words.__getitem__, texts[i].split(" ")[1:]))
        for word in plain:
            if len(word) > 64:
                del self.words[word]
        return [out[i] for i in range(len(texts))]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each pre-token: its pair of lowest rank is merged, the leftmost of equals, until none is left."""
        whole = [self.ranks.get(piece) for piece in pieces]
        merged = iter(self._merge([piece for piece, rank in zip(pieces, whole) if rank is None]))
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        if not pieces:
            return []
        gaps = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
        part = self.byte_ids[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)]
        part[gaps] = self.GAP
        n = len(part)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        waiting = np.full(n, -1)             # rank of the pair that starts here; -1: none
        alive = np.ones(n, dtype=bool)
        queue = RankQueue()

        def look(at: np.ndarray) -> None:
            """Queue the pairs that now start at these positions."""
            waiting[at] = ranks = self._pair_rank(part[at], part[after[at]])
            fits = ranks >= 0
            if fits.any():
                queue.push(ranks[fits], at[fits])

        look(np.arange(n - 1))
        while queue.filled:
            rank, at = queue.pop()
            at = at[waiting[at] == rank]
            if len(at) > 1:
                at = np.sort(at)
                at = at[np.r_[True, at[1:] != at[:-1]]]
                at = self._apart(at, after)
                if rank in self.reopening:
                    now = self._before_lower(rank, at, np.searchsorted(gaps, at), part[before[at]], part[after[after[at]]])
                    if not now.all():
                        queue.push(np.full((~now).sum(), rank), at[~now])
                        at = at[now]
            if not len(at):
                continue
            gone = after[at]
            end = after[gone]
            part[at], after[at], before[end] = rank, end, at
            waiting[gone], alive[gone] = -1, False
            look(np.concatenate([at, before[at]]))
        ids = part[alive]
        edges = np.flatnonzero(ids == self.GAP) * 4
        packed = ids.astype("<u4").tobytes()
        return [packed[a + 4:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 21 | right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], -1)

    def _before_lower(self, rank: int, at: np.ndarray, piece: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which of these pairs merge now: in each pre-token, up to the first whose merge makes a pair of lower rank.

        That pair has its turn before the rest.  A neighbour may itself be merged by then, so both forms count.
        """
        own = np.full(len(at), rank)
        lower = np.zeros(len(at), dtype=bool)
        for a, b in ((left, own), (own, right), (own, own)):
            made = self._pair_rank(a, b)
            lower |= (made >= 0) & (made < rank)
        earlier = np.cumsum(lower) - lower
        return earlier == earlier[np.searchsorted(piece, piece)]

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs that overlap the next one, as in a run of one letter, every second from the left."""
        touching = after[at[:-1]] == at[1:]
        if not touching.any():
            return at
        index = np.arange(len(at))
        start = np.maximum.accumulate(np.where(np.r_[True, ~touching], index, 0))
        return at[(index - start) % 2 == 0]


def with_tokens(df: DataFrame, ranks: dict[bytes, int], text: str = "text", check: bool = False) -> DataFrame:
    """Append ``token_ids``, the text's ids as little-endian unsigned 32-bit integers, and ``n_tokens``.

    With ``check`` the ids are decoded again: ``intact`` tells whether they give the
    same text, ``decoded_sha256`` is the digest of what they give.  A null or empty text
    has no ids.  Text that looks like a special token is ordinary text.  ``ranks`` is a
    vocabulary, about a megabyte, and travels with the task.  A task holds the ids of a
    few hundred texts at a time.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    names = ["token_ids", "n_tokens"] + ["intact", "decoded_sha256"] * check

    @F.arrow_udf("struct<token_ids:binary,n_tokens:bigint,intact:boolean,decoded_sha256:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ByteBpe(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                texts = [t or "" for t in batch.slice(at, 500).to_pylist()]
                ids = coder.encode(texts)
                same, digests = [None] * len(texts), [None] * len(texts)
                for i, text in enumerate(texts if check else ()):
                    decoded = coder.decode(ids[i])
                    same[i], digests[i] = decoded == text.encode(), hashlib.sha256(decoded).hexdigest()
                yield struct_array({
                    "token_ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "intact": pa.array(same, pa.bool_()), "decoded_sha256": pa.array(digests, pa.string())})

    return append(df, encode(F.col(text).cast("string")), names)


def decode_tokens(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Append ``decoded``, the bytes that the ids stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    coders: list[ByteBpe] = []

    @F.arrow_udf("struct<decoded:binary>")
    def decode(column: pa.Array) -> pa.Array:
        if not coders:
            coders.append(ByteBpe(shared.value))
        return struct_array({"decoded": pa.array([coders[0].decode(x) for x in utf8(column)], pa.binary())})

    return append(df, decode(F.col(ids)), ["decoded"])
