"""Byte-level BPE encoding and decoding by longest matches and backtracking.

A token sequence is what the merges produce exactly when every two adjacent
tokens are compatible, that is, no merge across their boundary comes before
the merges that build them.  Encoding therefore takes the longest token at
each position, checks it against the token before, and steps back to a
shorter one when they do not fit.  Each position is tried once, so the time is
linear in the text.  Bytes are mapped to Latin-1 characters for the trie.

Most texts have many words that are seen for the first time.  Those of several
texts are encoded at once, by merging the bytes of all their pieces side by side.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.support import WordCache, text_of, vocabulary_path

RANKS = "byte_bpe_50k.tiktoken"
# The vocabulary's published split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a space that no word follows: the pattern then looks
# further than one space-separated word.
OPEN_SPACE = re.compile(r"\s (?:\s|\Z)")
NEVER = 1 << 62
LAST = np.iinfo(np.int32).max  # a rank above all others
SIDE_BY_SIDE = 2048  # pieces merged at a time
LONG_PIECE = 40  # bytes; merging takes quadratic time
TEXTS_AT_ONCE = 1 << 20  # characters


class ByteBpe:
    """A vocabulary given as ranks: bytes of each token with its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import ahocorasick
        import regex

        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.trie.add_word(token, rank)
        self.split = regex.compile(pattern).findall
        self.edges: dict[tuple[int, bool], list[tuple[str, int]]] = {}
        self.compatible: dict[int, bool] = {}
        pairs = {
            self.ids[token[:cut]] << 32 | self.ids[token[cut:]]: rank
            for token, rank in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        }
        self.pairs = np.array([*sorted(pairs), NEVER])
        self.pair_ranks = np.array([*(pairs[pair] for pair in sorted(pairs)), LAST], np.int32)
        self.byte_ids = np.array([self.ids.get(chr(byte), -1) for byte in range(256)], np.int32)

    def merge(self, token: str) -> list[str]:
        """Merge the characters of a token by rank until two parts are left."""
        parts = list(token)
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, rank: int, right: bool) -> list[tuple[str, int]]:
        """What stands at a token's edge while it is built: each part, and the rank of the merge that ends it."""
        found = self.edges.get((rank, right))
        if found is None:
            part, until, found = self.tokens[rank], NEVER, []
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until, part = self.ids[part], self.merge(part)[-1 if right else 0]
            self.edges[rank, right] = found
        return found

    def fit(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` side by side.

        Merges of equal rank go from left to right.
        """
        pair = left << 32 | right
        found = self.compatible.get(pair)
        if found is None:
            found = not any(
                (rank := self.ids.get(a + b, NEVER)) < a_until and rank <= b_until and rank < NEVER
                for a, a_until in self.edge(left, True)
                for b, b_until in self.edge(right, False)
            )
            if len(self.compatible) >= 1 << 19:
                self.compatible.clear()
            self.compatible[pair] = found
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern, given as Latin-1 characters of its bytes."""
        if piece in self.ids:
            return [self.ids[piece]]
        found: list[int] = []
        starts: list[int] = []
        tried = bytearray(len(piece) + 1)
        at, limit = 0, self.longest
        while at < len(piece):
            length = self.trie.longest_prefix(piece[at : at + limit]) if limit else 0
            while length:
                rank = self.ids.get(piece[at : at + length])
                if rank is not None and not tried[at + length] and (not found or self.fit(found[-1], rank)):
                    break
                length -= 1
            if length:
                found.append(rank)
                starts.append(at)
                at, limit = at + length, self.longest
            elif found:
                tried[at] = 1
                found.pop()
                limit, at = at - starts[-1] - 1, starts.pop()
            else:
                raise ValueError("the vocabulary lacks a token for a single byte")
        return found

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special strings in it are ordinary text."""
        return [rank for piece in self.split(text) for rank in self.encode_piece(piece.encode("utf-8", "replace").decode("latin-1"))]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each two tokens, ``LAST`` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], LAST)

    def merge_pieces(self, pieces: list[bytes]) -> Iterator[np.ndarray]:
        """Token ids of pieces of similar length, merged side by side: lowest rank first, from left to right."""
        width = max(map(len, pieces))
        codes = np.frombuffer(b"".join([piece.ljust(width, b"\0") for piece in pieces]), np.uint8).reshape(-1, width)
        lengths = np.array([len(piece) for piece in pieces])
        columns = np.arange(width)
        # Two more columns stand for the end, so that every token has a neighbour.
        tokens = np.zeros((len(pieces), width + 2), np.int32)
        tokens[:, :width] = self.byte_ids[codes]
        ranks = np.full((len(pieces), width + 1), LAST, np.int32)
        ranks[:, : width - 1] = self.ranks_of(tokens[:, : width - 1], tokens[:, 1:width])
        ranks[:, :width][columns >= lengths[:, None] - 1] = LAST
        found, rows = tokens.copy(), np.arange(len(pieces))
        while len(rows):
            at, every = ranks.argmin(axis=1), np.arange(len(rows))
            rank = ranks[every, at]
            done = rank == LAST
            if done.any():
                found[rows[done], : tokens.shape[1]] = tokens[done]
                rows, tokens, ranks, at, rank = rows[~done], tokens[~done], ranks[~done], at[~done], rank[~done]
                every = every[: len(rows)]
            lengths[rows] -= 1
            after = np.arange(tokens.shape[1] - 1) > at[:, None]
            tokens = np.where(after, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1])
            tokens[every, at] = rank
            follows, leads = at < lengths[rows] - 1, at > 0
            ranks[every, at] = LAST
            ranks[every[follows], at[follows]] = self.ranks_of(rank[follows], tokens[every[follows], at[follows] + 1])
            ranks[every[leads], at[leads] - 1] = self.ranks_of(tokens[every[leads], at[leads] - 1], rank[leads])
        return (ids[:length] for ids, length in zip(found, lengths.tolist()))

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Token ids, as unsigned 32-bit numbers, of words that begin with a space and do not end with white space."""
        pieces = self.split("".join(words))  # always split between such words
        lasts = np.searchsorted(np.cumsum([len(piece) for piece in pieces]), np.cumsum([len(word) for word in words])) + 1
        coded = [piece.encode("utf-8", "replace") for piece in pieces]
        found = {piece: self.ids.get(piece.decode("latin-1")) for piece in set(coded)}
        found = {piece: None if rank is None else array("I", [rank]).tobytes() for piece, rank in found.items()}
        open_pieces = sorted((piece for piece, ids in found.items() if ids is None), key=len)
        while open_pieces and len(open_pieces[-1]) > LONG_PIECE:
            piece = open_pieces.pop()
            found[piece] = array("I", self.encode_piece(piece.decode("latin-1"))).tobytes()
        for first in range(0, len(open_pieces), SIDE_BY_SIDE):
            some = open_pieces[first : first + SIDE_BY_SIDE]
            found.update(zip(some, (ids.tobytes() for ids in self.merge_pieces(some))))
        tokens, first = list(map(found.__getitem__, coded)), 0
        for last in lasts.tolist():
            yield b"".join(tokens[first:last])
            first = last


def decode(ids: Iterable[int], tokens: dict[int, bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of lines ``base64-token rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def spaced_words(text: str) -> list[str] | None:
    """Split before single spaces, where the pattern always splits too.

    ``None`` if the text has white space that the pattern matches across such
    a split.
    """
    if OPEN_SPACE.search(text):
        return None
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def some_texts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in runs of about ``TEXTS_AT_ONCE`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1])
        if size >= TEXTS_AT_ONCE:
            yield run
            run, size = [], 0
    yield run


class EncodedWords(WordCache):
    """Token ids of words, as unsigned 32-bit numbers."""

    def __init__(self, codec: ByteBpe):
        super().__init__(lambda word: array("I", codec.encode(word)).tobytes())
        self.codec = codec

    def learn(self, words: set[str]) -> None:
        """Encode those of the words that are new at once, but for a few that need a look at their neighbours."""
        if len(self) + len(words) > self.limit:
            self.restart()
        new = [word for word in words.difference(self) if word[:1] == " " and len(word) <= self.longest and not word[-1].isspace()]
        self.update(zip(new, self.codec.encode_words(new)))


@cache
def _codec(name: str, folder: str | None) -> tuple[ByteBpe, EncodedWords]:
    codec = ByteBpe(read_ranks(vocabulary_path(name, folder)))
    return codec, EncodedWords(codec)


def encode_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks: str = RANKS, folder: str | None = None) -> DataFrame:
    """Token ids of every text: the id column and ``tokens``, binary.

    ``tokens`` holds little-endian unsigned 32-bit ids.  One row per input
    row; NULL and empty texts have no tokens, and other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, cached = _codec(ranks, folder)
        for batch in batches:
            found: list[bytes] = []
            for texts in some_texts(batch.column(1)):
                split = [spaced_words(text) for text in texts]
                cached.learn(set().union(*filter(None, split)))
                for text, words in zip(texts, split):
                    found.append(array("I", codec.encode(text)).tobytes() if words is None else b"".join(map(cached.__getitem__, words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "tokens"])

    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    schema = texts.select("id").schema.add("tokens", "binary")
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def token_digests(encoded: DataFrame, id_column: str = "doc_id", ranks: str = RANKS, folder: str | None = None) -> DataFrame:
    """Decode the ``tokens`` of :func:`encode_documents` and describe both sides.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    one space) and ``decoded_sha256`` (of the decoded bytes).
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in read_ranks(vocabulary_path(ranks, folder)).items()}
        names = {rank: str(rank) for rank in token_bytes}
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for tokens in batch.column(1).to_pylist():
                ids = array("I", tokens)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(decode(ids, token_bytes)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = encoded.select(F.col(id_column).alias("id"), "tokens")
    schema = rows.select("id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return rows.mapInArrow(digest, schema).withColumnRenamed("id", id_column)
