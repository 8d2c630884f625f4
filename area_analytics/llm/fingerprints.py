"""SimHash fingerprints of word shingles, computed batch by batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from area_analytics.llm.words import text_blocks

FINGERPRINT_BITS = 64
HASH_SEED = 42
#: Shingles whose bits are unpacked at once; 64 bytes each.
BLOCK_SHINGLES = 250_000


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of ``shingle_words`` words, repeats included.

    Words are runs of characters other than ASCII white space, A-Z lower-cased, joined by
    one space. A text with fewer words gives one hash of all its words, a text without
    words (or null) gives none.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        shingles = [joined[a:b] for a, b in zip(starts.tolist(), ends[shingle_words - 1 :].tolist(), strict=False)]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(shingle, HASH_SEED) for shingle in shingles), dtype=np.uint64, count=len(shingles))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``; 0 for none."""
    ones = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK_SHINGLES):
        block = hashes[start : start + BLOCK_SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def simhash(texts: Sequence[str | None] | pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit number with the same bits."""
    bits = (majority_bits(shingle_hashes(text, shingle_words)) for _, block in text_blocks(texts) for text in block)
    return np.fromiter(bits, dtype=np.uint64, count=len(texts)).view(np.int64)
