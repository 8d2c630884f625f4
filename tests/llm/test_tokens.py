"""Token files, packing and byte-level BPE against the tokenizer libraries and by round trip."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from area_analytics.llm import bin_completion, token_files
from area_analytics.llm.bin_completion import best_fit_decreasing, pack_counts
from area_analytics.llm.byte_bpe import SPLIT_PATTERN, ByteEncoder, StreamingDecoder, encode_and_decode, read_ranks
from area_analytics.llm.packing import pack_pieces, token_pieces
from area_analytics.llm.token_files import SEQUENCE_LENGTH, SequenceFile, TokenFormat, read_token_files, write_token_files
from area_analytics.llm.tokenize import PartEncoder, TextEncoder, tokenizer_path

from .conftest import odd_texts


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return TextEncoder(file.read())


@pytest.fixture(scope="module")
def byte_encoder():
    with open(tokenizer_path(name="byte_bpe_multi_50k.tiktoken"), encoding="utf-8") as file:
        return ByteEncoder(file.read())


def library_ids(texts, end_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [e.ids + [end_id] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_remembered_parts_give_the_library_ids(encoder):
    texts = [*odd_texts(), "End.\nNext, and... 'tis <|endoftext|>  İ é"]
    for _ in range(2):  # the second time from memory
        assert [ids.tolist() for ids in encoder.encode(texts, 2)] == library_ids(texts, 2)


def test_token_files_hold_all_documents_in_order(documents, encoder, scratch):
    write_token_files(documents, encoder, 2, f"{scratch}/files")
    rows = sorted(read_token_files(documents.sparkSession, f"{scratch}/files").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i)) and len(ids) == documents.count()
    texts = dict(documents.select("doc_id", "text").collect())
    expected = library_ids([texts[i] for i in ids], 2)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == (np.cumsum([0] + [len(e) for e in expected])[:-1]).tolist()


def test_sequences_are_read_without_their_neighbours(documents, encoder, scratch):
    write_token_files(documents.where("doc_id = 8").coalesce(1), encoder, 2, f"{scratch}/one")
    [path] = [os.path.join(scratch, "one/ids", name) for name in os.listdir(f"{scratch}/one/ids")]
    [expected] = library_ids([odd_texts()[8]], 2)
    ids, mask = SequenceFile(path).sequence(1)
    assert ids[mask].tolist() == expected[SEQUENCE_LENGTH : 2 * SEQUENCE_LENGTH]
    last, mask = SequenceFile(path).sequence(len(expected) // SEQUENCE_LENGTH)
    assert mask.sum() == len(expected) % SEQUENCE_LENGTH and not last[~mask].any()


def test_token_files_are_read_back_by_several_tasks(documents, encoder, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_IN_ROW", 3)
    monkeypatch.setattr(token_files, "IDS_IN_TASK", 2_000)
    write_token_files(documents, encoder, 2, f"{scratch}/files")
    found = read_token_files(documents.sparkSession, f"{scratch}/files").withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 1
    texts = {doc_id: ids for doc_id, ids in zip(range(39), library_ids(odd_texts(), 2), strict=True)}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == texts[r.doc_id] for r in found if r.doc_id is not None)
    assert sum(r.n_tokens for r in found) == max(r.start + r.n_tokens for r in found)


class WideEncoder(PartEncoder):
    """A made-up vocabulary of 70,000 ids, one for each number."""

    def largest_id(self):
        return 70_000

    def split(self, texts):
        return pc.split_pattern(pa.array(texts, pa.large_string()), " ")

    def encode_parts(self, parts):
        return [[int(part)] if part else [] for part in parts]


def test_large_ids_come_back_whole(spark, scratch):
    texts = spark.createDataFrame([(1, "65535 65536 70000"), (2, None)], "doc_id bigint, text string")
    write_token_files(texts, WideEncoder(), 69_999, f"{scratch}/wide")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, f"{scratch}/wide").collect()}
    assert found == {1: [65535, 65536, 70000, 69999], 2: [69999]}
    with pytest.raises(ValueError, match="16 bits"):
        write_token_files(texts, WideEncoder(), 2, f"{scratch}/narrow", TokenFormat())


def test_empty_tables(no_documents, encoder, byte_encoder, scratch):
    write_token_files(no_documents, encoder, 2, f"{scratch}/none")
    assert read_token_files(no_documents.sparkSession, f"{scratch}/none").count() == 0
    assert pack_pieces(token_pieces(no_documents, encoder, 0, 64), 64).count() == 0
    assert encode_and_decode(no_documents, byte_encoder).count() == 0


def test_packing_keeps_every_id_once(documents, encoder):
    capacity = 256
    placed = pack_pieces(token_pieces(documents, encoder, 0, capacity), capacity).toPandas()
    whole = documents.select("doc_id", "text").collect()
    expected = Counter((r.doc_id, tuple(ids)) for r, ids in zip(whole, library_ids([r.text for r in whole], 0), strict=True))
    single = placed[~placed.doc_id.isin([4]) & placed.doc_id.notna()].sort_values(["doc_id", "piece"])
    for doc_id, pieces in single.groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4")
        assert expected[doc_id, tuple(ids.tolist())] == 1
        assert (pieces.length.iloc[:-1] == capacity).all()
    assert placed.length.sum() == sum(len(ids) * n for (_, ids), n in expected.items())
    for _, pieces in placed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert pieces.length.sum() <= capacity


def fewest_bins(items, capacity):
    """By trying all ways to fill the bin of the first item."""
    if not items:
        return 0
    first, rest = items[0], items[1:]
    best = len(items)
    for n in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), n):
            if first + sum(rest[i] for i in chosen) <= capacity:
                best = min(best, 1 + fewest_bins([x for i, x in enumerate(rest) if i not in chosen], capacity))
    return best


def test_bin_completion_against_all_packings():
    rng = random.Random(4)
    worse = 0
    for _ in range(60):
        items = [rng.randint(2, 20) for _ in range(7)]
        packing = pack_counts(Counter(items), 20)
        assert Counter(x for filling, n in packing for x in filling * n) == Counter(items)
        assert all(sum(filling) <= 20 for filling, _ in packing)
        worse += sum(n for _, n in packing) > fewest_bins(items, 20)
    assert worse == 0


def test_exhausted_search_finds_the_optimum(monkeypatch):
    # Without a bound to stop at or another packing to start from, only the search is left.
    monkeypatch.setattr(bin_completion, "fewest_possible", lambda counts, capacity: 0)
    monkeypatch.setattr(bin_completion, "fill_evenly", lambda counts, capacity, by_amount: best_fit_decreasing(counts, capacity))
    rng = random.Random(4)
    improved = 0
    for _ in range(150):
        items = [rng.randint(2, 14) for _ in range(8)]
        fewest = fewest_bins(items, 20)
        assert sum(n for _, n in pack_counts(Counter(items), 20, max_nodes=10**6)) == fewest
        improved += fewest < sum(n for _, n in best_fit_decreasing(Counter(items), 20))
    assert improved


def test_search_improves_on_best_fit():
    counts = Counter([6, 5, 5, 4, 4, 3, 3])  # best fit leaves 10-unit bins at 6+4, 5+5, 4+3+3: already perfect
    assert sum(n for _, n in pack_counts(counts, 10)) == 3
    hard = Counter([7, 6, 5, 5, 4, 3, 2, 2, 2, 4])  # 40 units
    assert sum(n for _, n in pack_counts(hard, 10)) <= sum(n for _, n in best_fit_decreasing(hard, 10))


def test_search_spreads_frequent_lengths():
    assert sum(n for _, n in pack_counts({900: 7_000, 287: 28_000}, 2048)) == 7_000
    rng = random.Random(9)
    counts = Counter(min(2048, int(rng.lognormvariate(5.8, 1))) for _ in range(6_000)) + Counter({600: 3_000})
    packing = pack_counts(counts, 2048)
    placed = Counter()
    for filling, n in packing:
        assert sum(filling) <= 2048
        placed.update({length: n * filling.count(length) for length in set(filling)})
    assert placed == counts
    assert sum(n for _, n in packing) == -(-sum(length * n for length, n in counts.items()) // 2048)


def test_transducer_gives_the_library_ids(byte_encoder):
    import tiktoken

    library = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(byte_encoder.ranks_text), special_tokens={}
    )
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdethe \n\t'sé日🙂 ") for _ in range(150)) for _ in range(200)]
    texts += [*odd_texts(), "x" * 3000, "ab" * 500, " 's\x0b\x0b y"]
    found = [ids.tolist() for ids in byte_encoder.encode(texts)]
    assert found == [library.encode_ordinary(text or "") for text in texts]
    assert [byte_encoder.decode(ids) for ids in found] == [text or "" for text in texts]


def test_streaming_decoder_waits_for_whole_characters():
    decoder = StreamingDecoder({0: b"a\xf0\x9f", 1: b"\x99\x82", 2: b"\xc3"})
    assert [decoder.feed([0]), decoder.feed([1]), decoder.feed([2]), decoder.finish()] == ["a", "🙂", "", "�"]


def test_encoding_documents_round_trip(documents, byte_encoder):
    for row in encode_and_decode(documents, byte_encoder).collect():
        assert row.decoded == (row.text or "") and row.key in ("k", None)
