"""Byte-level BPE by a transducer that is built while it runs.

BPE has one result for each sequence of bytes, and a sequence of tokens is that result
exactly if each two neighbours are: merging their joined bytes gives the same two tokens.
A nondeterministic transducer reads a word byte by byte and guesses where tokens end, with
only such neighbours allowed. It is made deterministic state by state as words need it. A
state holds all guesses still alive, and what they agree on is emitted, so that a token
leaves as soon as a few more bytes settle it.
"""

from __future__ import annotations

import base64
import codecs
import math
import os
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.tokenize import PartEncoder

#: How texts are cut before any merge, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for Arrow's expressions, which have no lookahead and know only ASCII white space.
_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_VISIBLE = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
_CUT = "\x00"
#: Deterministic states, steps needed once, and pairs of neighbouring tokens kept at a time.
MAX_STATES, MAX_NEEDED, MAX_NEIGHBOURS = 200_000, 1_000_000, 1_500_000
#: Ids that are decoded at a time.
DECODED_TOGETHER = 4096

Guess = tuple[int, int, tuple[int, ...]]


def read_ranks(text: str) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, text.splitlines()))}


def merge(piece: bytes, ranks: dict[bytes, int], below: float = math.inf) -> list[int]:
    """Ids of ``piece`` by merging the neighbours of lowest rank until none ranks ``below`` that."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


class MergeTransducer:
    """The transducer of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.neighbours: dict[int, bool] = {}
        self.borders: dict[int, dict[int, list[tuple[bytes, float]]]] = {0: {}, -1: {}}
        self.branches: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.branches.setdefault(node << 8 | byte, len(self.branches) + 1)
            self.ends[node] = rank
        self._restart()

    def _restart(self) -> None:
        start: tuple[Guess, ...] = ((0, -1, ()),)
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.needed: set[int] = set()

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is a token is that token.

        Most steps past the usual beginnings are taken once and never again. So a step
        becomes part of the transducer the second time it is needed; the first time, the
        rest of the piece is read without keeping any states.
        """
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(self.states) > MAX_STATES:
            self._restart()
        state, ids, steps = 0, [], self.steps
        for i, byte in enumerate(piece):
            step = steps.get(state << 8 | byte)
            if step is None:
                if state << 8 | byte not in self.needed:
                    return ids + self._read(state, piece[i:])
                step = self._determine(state, byte)
            state, emitted = step
            ids += emitted
        return ids + self._last(self.states[state])

    def _read(self, state: int, rest: bytes) -> list[int]:
        """Ids of the rest of a piece, from a state on."""
        if len(self.needed) > MAX_NEEDED:
            self.needed.clear()
        self.needed.add(state << 8 | rest[0])
        guesses, ids = self.states[state], []
        for byte in rest:
            guesses, settled = self._next(guesses, byte)
            ids += settled
        return ids + self._last(guesses)

    @staticmethod
    def _last(guesses: tuple[Guess, ...]) -> list[int]:
        return next(list(pending) for node, _, pending in guesses if node == 0)

    def _determine(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Builds the step from ``state`` on ``byte``: the next state and the ids it settles."""
        following, settled = self._next(self.states[state], byte)
        step = self.steps[state << 8 | byte] = self._number(following), settled
        return step

    def _number(self, guesses: tuple[Guess, ...]) -> int:
        number = self.numbers.setdefault(guesses, len(self.states))
        if number == len(self.states):
            self.states.append(guesses)
        return number

    def _next(self, before: tuple[Guess, ...], byte: int) -> tuple[tuple[Guess, ...], tuple[int, ...]]:
        """The guesses that outlive one more byte, and the ids on which they agree."""
        guesses: list[Guess] = []
        branches, ends, neighbours = self.branches, self.ends, self.neighbours
        open_end = False
        for node, last, pending in before:
            node = branches.get(node << 8 | byte)
            if node is None:
                continue
            guesses.append((node, last, pending))
            open_end = open_end or not pending
            token = ends.get(node)
            if token is not None:
                follows = neighbours.get(last << 32 | token)
                if follows is None:
                    if len(neighbours) > MAX_NEIGHBOURS:
                        neighbours.clear()
                    follows = neighbours[last << 32 | token] = self._follows(last, token)
                if follows:
                    guesses.append((0, token, (*pending, token)))
        if open_end:
            return tuple(guesses), ()
        settled = guesses[0][2] if len(guesses) == 1 else os.path.commonprefix([pending for _, _, pending in guesses])
        return tuple([(node, last, pending[len(settled) :]) for node, last, pending in guesses]), settled

    def _follows(self, last: int, token: int) -> bool:
        """Whether merging keeps ``last`` and ``token`` as they are, side by side.

        Each was merged from smaller parts, and only the parts at the border could have
        merged across it. They do so if that merge ranks before those that took them in; of
        equal merges, the one further left comes first.
        """
        own = self._border(token, 0)
        if last < 0 or not own:
            return bool(own)
        for left, left_until in self._border(last, -1):
            for right, right_until in own:
                across = self.ranks.get(left + right)
                if across is not None and across < left_until and across <= right_until:
                    return False
        return True

    def _border(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The token and the parts at its first (0) or last (-1) place while it was merged.

        Each comes with the rank of the merge that took it in. Empty if merging a token's own
        bytes doesn't give the token, which then never occurs.
        """
        found = self.borders[side].get(token)
        if found is None:
            part, until, found = self.tokens[token], math.inf, []
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until = self.ranks[part]
                halves = merge(part, self.ranks, below=until)
                if len(halves) != 2:
                    found = []
                    break
                part = self.tokens[halves[side]]
            self.borders[side][token] = found
        return found


class ByteEncoder(PartEncoder):
    """Encodes texts by the ranks of a ``.tiktoken`` file, without special tokens.

    Each match of the split pattern is encoded separately. It is sent to the workers as
    the file's text and builds its transducer there.
    """

    def __init__(self, ranks_text: str):
        super().__init__()
        self.ranks_text = ranks_text
        self.transducer = MergeTransducer(read_ranks(ranks_text))
        self.pattern = regex.compile(SPLIT_PATTERN)

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks_text,)

    def largest_id(self) -> int:
        return max(self.transducer.tokens)

    def split(self, texts: list[str]) -> pa.ListArray | pa.LargeListArray:
        if any(_CUT in text for text in texts):
            return pa.array([self.pattern.findall(text) for text in texts], type=pa.large_list(pa.large_string()))
        marked = pc.replace_substring_regex(pa.array(texts, type=pa.large_string()), _VISIBLE, rf"{_CUT}\0{_CUT}")
        # What is left between the matches is white space. Its last character stands alone
        # where a visible one follows.
        marked = pc.replace_substring_regex(marked, rf"([{_SPACE}]){_CUT}([^ {_CUT}])", rf"{_CUT}\1{_CUT}\2")
        return pc.split_pattern(marked, _CUT)

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        return [self.transducer.encode(part.encode()) if part else [] for part in parts]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        decoder, ids = StreamingDecoder(self.transducer.tokens), list(ids)
        chunks = [decoder.feed(ids[i : i + DECODED_TOGETHER]) for i in range(0, len(ids), DECODED_TOGETHER)]
        return "".join(chunks) + decoder.finish()


class StreamingDecoder:
    """Turns ids into text as they come.

    The state of an incremental UTF-8 decoder is all that is kept between calls: a
    character whose bytes lie in several tokens appears once its last byte has come.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens, self.machine = tokens, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def finish(self) -> str:
        return self.machine.decode(b"", True)


def encode_and_decode(documents: DataFrame, encoder: ByteEncoder) -> DataFrame:
    """``documents`` with the ``ids`` of their whole texts and the text ``decoded`` from these.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null text is an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        encoder, ids, decoded = shared.value, [], []
        for found in encoder.encode(texts):
            ids.append(found.astype("<u4").tobytes())
            decoded.append(encoder.decode(found.tolist()))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    coded = documents.withColumn("_coded", both(F.col("text").cast("string")))
    return coded.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
