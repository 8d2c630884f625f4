"""Token ids of whole texts with a tokenizer file that drops white space and case.

Such a tokenizer treats the parts of a text between spaces on their own, and most of them
recur. So Arrow splits the texts and finds the distinct parts, each is encoded once by the
tokenizers library and remembered, and array operations gather the ids of a text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from area_analytics.llm.words import text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes of text that are split at once; a longer text is split alone.
BLOCK_BYTES = 1_500_000
#: First character after the Latin letters, whose lower case is the same in all libraries.
LATIN_END = 0x250


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A file of the tokenizer folder, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PartEncoder:
    """Encodes texts part by part and remembers the ids of the parts met so far.

    Subclasses say how texts fall into parts (empty ones have no ids) and how new parts are
    encoded. At most about ``max_parts`` distinct parts are remembered at a time.
    """

    max_parts = 800_000

    def __init__(self) -> None:
        self._forget()

    def split(self, texts: list[str]) -> pa.ListArray | pa.LargeListArray:
        raise NotImplementedError

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def largest_id(self) -> int:
        """The largest id of the vocabulary."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.known = pa.array([], type=pa.large_string())
        self.starts = np.zeros(1024, dtype=np.int64)
        self.lengths = np.zeros(1024, dtype=np.int64)
        self.ids = np.zeros(4096, dtype=np.uint32)
        self.used = 0

    def _learn(self, parts: list[str]) -> None:
        encoded = self.encode_parts(parts)
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        first, total = len(self.known), int(lengths.sum())
        self.starts = _room(self.starts, first + len(parts))
        self.lengths = _room(self.lengths, first + len(parts))
        self.ids = _room(self.ids, self.used + total)
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=total)
        self.lengths[first : first + len(parts)] = lengths
        self.starts[first : first + len(parts)] = self.used + np.cumsum(lengths) - lengths
        self.used += total
        self.known = pa.concat_arrays([self.known, pa.array(parts, type=pa.large_string())])

    def encode_blocks(self, texts: Sequence[str | None] | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of texts as (number of ids of each text, all their ids); null is empty."""
        for _, block in text_blocks(texts, BLOCK_BYTES):
            parts = self.split(block)
            counts = np.diff(parts.offsets.to_numpy())
            coded = parts.flatten().dictionary_encode()
            distinct = coded.dictionary
            if len(self.known) > self.max_parts:
                self._forget()
            rows = pc.index_in(distinct, value_set=self.known)
            if rows.null_count:
                new = distinct.filter(rows.is_null()).to_numpy(zero_copy_only=False).tolist()
                rows = pc.replace_with_mask(rows, rows.is_null(), pa.array(range(len(self.known), len(self.known) + len(new)), pa.int32()))
                self._learn(new)
            rows = rows.to_numpy()[coded.indices.to_numpy()]
            lengths = self.lengths[rows]
            ends = np.cumsum(lengths)
            places = np.repeat(self.starts[rows] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))
            text_ends = np.concatenate([[0], ends])[np.cumsum(counts)]
            yield np.diff(text_ends, prepend=0), self.ids[places]

    def encode(self, texts: Sequence[str | None] | pa.Array, end_id: int | None = None) -> Iterator[np.ndarray]:
        """The ids of each text, each followed by ``end_id`` if one is given."""
        for lengths, ids in self.encode_blocks(texts):
            ends = np.cumsum(lengths)
            if end_id is not None:
                ids = np.insert(ids, ends, end_id)
                ends += np.arange(1, len(ends) + 1)
            yield from np.split(ids, ends[:-1])


class TextEncoder(PartEncoder):
    """Encodes texts with a tokenizers file (given as its JSON text), without special tokens.

    It is sent to the workers as text and loads the tokenizer there.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer_json, self.tokenizer = tokenizer_json, None

    def __reduce__(self) -> tuple:
        return type(self), (self.tokenizer_json,)

    def _load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {i: letters.pre_tokenize_str(chr(i))[0][0] for i in range(0x80, LATIN_END) if chr(i).isalpha()}
        probes = ["words", "été", "straße"]
        self.plain_words = False
        usual = self.encode_parts(probes)
        self.plain_words = usual == [self._encode_word(word) for word in probes]

    def largest_id(self) -> int:
        if self.tokenizer is None:
            self._load()
        return max(self.tokenizer.get_vocab(with_added_tokens=True).values())

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a word that normalization leaves alone, straight from the model."""
        seen = word if word.isascii() else word.translate(self.spelling)
        return [token.id for token in self.tokenizer.model.tokenize(seen)]

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        if self.tokenizer is None:
            self._load()
        encoded: list[list[int] | None] = [None] * len(parts)
        if self.plain_words:
            for i, part in enumerate(parts):
                if part.isalpha() and part.islower() and (part.isascii() or max(part) < chr(LATIN_END)):
                    encoded[i] = self._encode_word(part)
        others = [i for i, ids in enumerate(encoded) if ids is None]
        for i, found in zip(others, self.tokenizer.encode_batch_fast([parts[i] for i in others], add_special_tokens=False), strict=True):
            encoded[i] = found.ids
        return encoded

    def split(self, texts: list[str]) -> pa.LargeListArray:
        """The parts of each text between spaces and line ends.

        ASCII letters are lowered, and a full stop or comma that ends a word is a part of its
        own. Neither changes the ids, but it leaves fewer distinct parts.
        """
        lines = pc.ascii_lower(pc.replace_substring(pa.array(texts, type=pa.large_string()), "\n", " "))
        return pc.split_pattern(pc.replace_substring_regex(lines, r"([a-z])([.,]) ", r"\1 \2 "), " ")


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size - len(array), len(array)), dtype=array.dtype)])
