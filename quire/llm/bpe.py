"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

Encoding a piece of text by merge ranks looks as if it needed the whole piece, but the tokens of a
prefix are fixed up to a short tail: the last token of a prefix is the one vocabulary entry ending
there that does not merge with the token before it. A transducer state therefore holds only the
positions from which a longer token could still grow, each with the tokens since the last point all
of them share; those shared tokens are emitted. Since no token outgrows the longest vocabulary entry,
the lookahead is bounded. States and transitions are built when a text first needs them.

Token ids are stored packed, as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType

from quire.llm.tables import map_batches, read_table, worker_cache

# Splits a text into the pieces that are encoded separately.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
_SPACE_AFTER_SPACE = regex.compile(r"\s ")
_START = -1  # stands for the token before a piece's first


def load_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks by token bytes from a file with one ``base64 rank`` pair per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def _merges(parts: list[bytes], ranks: dict[bytes, int]) -> Iterator[int]:
    """Merge the neighbours of lowest rank in place, leftmost first, and give each merge's rank."""
    none = len(ranks) + 1
    while len(parts) > 1:
        options = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        best = min(options)
        if best == none:
            break
        i = options.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        yield best


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of a piece by repeatedly merging the neighbours of lowest rank, leftmost first."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    for _ in _merges(parts, ranks):
        pass
    return [ranks[p] for p in parts]


class _State(dict):
    """Moves by byte: (next state, emitted tokens). ``tail`` holds the bytes since the earliest open
    position; ``opened`` per open position its distance back, the token before it and the tokens not
    yet emitted, the end of the input last.
    """

    __slots__ = ("owner", "tail", "opened")

    def __init__(self, owner: Transducer, tail: bytes, opened: tuple):
        super().__init__()
        self.owner, self.tail, self.opened = owner, tail, opened

    def __missing__(self, byte: int) -> tuple[_State, tuple[int, ...]]:
        move = self[byte] = self.owner.build(self, byte)
        return move


class Transducer:
    """Turns the bytes of a piece into token ids, one transition per byte."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = 250_000):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.beginnings = {t[:n] for t in ranks for n in range(1, len(t) + 1)}
        self.most_states = most_states
        self.states: dict[tuple, _State] = {}
        self.stable: dict[tuple[int, int], bool] = {}
        self.ends: dict[int, tuple | None] = {}
        self.start = self._state(b"", ((0, _START, ()),))

    def _state(self, tail: bytes, opened: tuple) -> _State:
        state = self.states.get((tail, opened))
        if state is None:
            state = self.states[tail, opened] = _State(self, tail, opened)
        return state

    def _forget(self) -> None:
        for state in self.states.values():
            state.clear()  # states refer to each other; this lets them go at once
        self.states.clear()
        self.stable.clear()
        self.start = self._state(b"", ((0, _START, ()),))

    def _ends_of(self, token: int) -> tuple[list, list] | None:
        """The first and the last part of a token while it is merged, each with the rank that ends it.

        None if the token does not come from merges of rising rank.
        """
        if token not in self.ends:
            whole = self.tokens[token]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            left, right, before = [parts[0]], [parts[-1]], -1
            left_until, right_until, rising = [], [], True
            for rank in _merges(parts, self.ranks):
                rising, before = rising and rank >= before, rank
                if len(parts[0]) > len(left[-1]):
                    left.append(parts[0])
                    left_until.append(rank)
                if len(parts[-1]) > len(right[-1]):
                    right.append(parts[-1])
                    right_until.append(rank)
            self.ends[token] = ((list(zip(left, [*left_until, inf])), list(zip(right, [*right_until, inf])))
                                if rising and len(parts) == 1 else None)
        return self.ends[token]

    def _stays_apart(self, before: int, token: int) -> bool:
        """Whether the two tokens, side by side, are what merging their joint bytes gives."""
        key = (before, token)
        if key not in self.stable:
            self.stable[key] = self._never_joined(before, token)
        return self.stable[key]

    def _never_joined(self, before: int, token: int) -> bool:
        here, there = before != _START and self._ends_of(before), self._ends_of(token)
        if not here or not there:
            pair = [token] if before == _START else [before, token]
            return merge_by_rank(b"".join(self.tokens[t] for t in pair), self.ranks) == pair
        # Follow the parts on both sides of the border. They join if that has a lower rank than the
        # merges that would end them; of equal ranks the leftmost comes first.
        rights, lefts = iter(here[1]), iter(there[0])
        (a, a_until), (b, b_until) = next(rights), next(lefts)
        while True:
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == inf:
                return True
            if a_until <= b_until:
                a, a_until = next(rights)
            else:
                b, b_until = next(lefts)

    def build(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """The move from ``state`` on ``byte``: exactly one vocabulary entry can end here."""
        tail = state.tail + bytes((byte,))
        following, reached = [], None
        for back, before, waiting in state.opened:
            span = tail[len(tail) - back - 1 :]
            if span in self.beginnings:
                following.append((back + 1, before, waiting))
                if reached is None and (token := self.ranks.get(span)) is not None and self._stays_apart(before, token):
                    reached = (0, token, (*waiting, token))
        following.append(reached)
        waiting = [w for _, _, w in following]
        low, high, shared = min(waiting), max(waiting), 0  # what these two share, all share
        while shared < len(low) and low[shared] == high[shared]:
            shared += 1
        opened = tuple([(b, t, w[shared:]) for b, t, w in following] if shared else following)
        return self._state(tail[len(tail) - opened[0][0] :], opened), low[:shared]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself in the vocabulary is one token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > self.most_states:
            self._forget()
        state, out = self.start, []
        for byte in piece:
            state, emitted = state[byte]
            if emitted:
                out += emitted
        out += state.opened[-1][2]
        return out


class _PackedPieces(dict):
    """Packed ids of the pieces met so far; emptied when it grows large."""

    def __init__(self, transducer: Transducer, most: int = 250_000):
        super().__init__()
        self.transducer, self.most = transducer, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.transducer.encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            self[piece] = packed
        return packed


class Encoder(dict):
    """Packed ids of whole texts, by way of the space-led words met so far.

    Where every space stands between other characters, a piece never reaches over the start of a
    space-led word, so such a word's ids can be kept whole. Other texts are split piece by piece.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 250_000):
        super().__init__()
        self.pieces, self.most = _PackedPieces(Transducer(ranks)), most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        packed = self._split(" " + word)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """Packed token ids of a text; NULL counts as empty."""
        if not text:
            return b""
        if _SPACE_AFTER_SPACE.search(text):
            return self._split(text)
        first, *words = text.split(" ")
        return self._split(first) + b"".join(map(self.__getitem__, words))


def decode_stream(chunks: Iterable[bytes], tokens: list[bytes]) -> Iterator[str]:
    """Text of packed token ids that arrive in chunks of any whole number of ids.

    A character may be spread over tokens and chunks: the incremental UTF-8 decoder keeps its state
    between chunks and gives a character once its last byte is there. Invalid bytes become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
    yield decoder.decode(b"", final=True)


class Codec:
    """Turns texts into packed token ids and back; a NULL text or NULL ids count as empty."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encode = Encoder(ranks).encode
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def decode(self, packed: bytes | None, chunk_ids: int = 16_384) -> str:
        packed, width = packed or b"", 4 * chunk_ids
        return "".join(decode_stream((packed[i : i + width] for i in range(0, len(packed), width)), self.tokens))


def _map_column(docs: DataFrame, ranks: dict[bytes, int], source: str, added: list[StructField], dropped: list[str],
                convert: Callable[[Codec, list], list[list]]) -> DataFrame:
    """Add columns that ``convert`` makes of column ``source``; a worker keeps one codec for a vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    vocabulary = hashlib.sha256(repr(sorted(ranks.items())).encode()).digest()
    kept = [f for f in docs.schema if f.name not in {*dropped, *(f.name for f in added)}]

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codecs_here = worker_cache(__name__)
        if vocabulary not in codecs_here:
            codecs_here[vocabulary] = Codec(shared.value)
        gc.disable()  # new states stay, so there is nothing to collect while they are built
        try:
            made = convert(codecs_here[vocabulary], batch.column(source).to_pylist())
        finally:
            gc.enable()
        gc.freeze()  # the kept states stay for later batches; collections need not visit them
        columns = [pa.array(x, to_arrow_type(f.dataType)) for x, f in zip(made, added)]
        yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *columns], [f.name for f in [*kept, *added]])

    return map_batches(docs, step, StructType([*kept, *added]))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out``, the packed token ids of column ``text``. A NULL or empty text has no tokens.

    Every row and every other column stays; an existing column named ``out`` is replaced.
    """
    return _map_column(docs, ranks, text, [StructField(out, BinaryType())], [],
                       lambda codec, texts: [list(map(codec.encode, texts))])


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded",
           chunk_ids: int = 16_384) -> DataFrame:
    """Add ``out``, the text of packed token ids; NULL ids give an empty text. Every row stays."""
    return _map_column(docs, ranks, ids, [StructField(out, StringType())], [],
                       lambda codec, packed: [[codec.decode(x, chunk_ids) for x in packed]])


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids",
               decoded: str = "decoded", intact: str = "intact") -> DataFrame:
    """Encode and decode in one step: ``ids``, ``decoded`` and ``intact`` take the place of column ``text``.

    ``intact`` says whether the ids decode to the text. NULL counts as an empty text; every row stays.
    """

    def convert(codec: Codec, texts: list) -> list[list]:
        packed = list(map(codec.encode, texts))
        back = list(map(codec.decode, packed))
        return [packed, back, [a == (b or "") for a, b in zip(back, texts)]]

    added = [StructField(ids, BinaryType()), StructField(decoded, StringType()), StructField(intact, BooleanType())]
    return _map_column(docs, ranks, text, added, [text], convert)


def default_vocabulary() -> str:
    """Path of the rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    ranks = load_ranks(vocabulary or default_vocabulary())
    return round_trip(read_table(spark, root, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
