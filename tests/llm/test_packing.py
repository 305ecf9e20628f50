"""Token ids match the tokenizer library, and packing places each token exactly once."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import make_documents_df, library_ids, odd_rows, prose
from tests.support import assert_rows
from touchline.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from touchline.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILENAME, packed_pieces
from touchline.llm.tokenizer import CachingEncoder, resolve_tokenizer_path


def assert_contiguous_sequences(pieces, max_length):
    """Assert that sequences are contiguous and within ``max_length``, and return their lengths."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= max_length
    return list(end_offsets.values())


@pytest.mark.parametrize("vocabulary", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_caching_encoder_matches_full_text_tokenization(vocabulary):
    rng = random.Random(1)
    encoder = CachingEncoder(
        Path(resolve_tokenizer_path(vocabulary)).read_text(encoding="utf-8"),
        max_words=900,
    )
    random_texts = [
        "".join(rng.choices("ab'st ~\t́ \x1c\x85Σé1.", k=40)) for _ in range(200)
    ]
    batches = [[text or "" for text in corpus.EDGE_CASE_TEXTS], random_texts, [""]]
    batches += [[prose(rng, 400, lang)] for lang in [*corpus.SYLLABLES] * 2]
    for texts in batches:
        encoded = (
            encoder.encode(pa.array(["skipped", *texts])[1:]).to_binary().to_pylist()
        )
        assert encoded == [library_ids(text, vocabulary)[:-4] for text in texts]


def test_each_placement_minimises_the_sum_of_squares():
    rng, capacity = random.Random(2), 12
    packer, levels = SumOfSquaresPacker(capacity), []

    def sum_of_squares(bin_levels):
        return sum(
            count**2
            for level, count in Counter(bin_levels).items()
            if 0 < level < capacity
        )

    for _ in range(400):
        length = rng.choice([2, 3, 5, 5, 7, 8, 12])
        open_levels = [0, *(level for level in levels if level < capacity)]
        min_cost = min(
            sum_of_squares([*open_levels[:i], level + length, *open_levels[i + 1 :]])
            for i, level in enumerate(open_levels)
            if level + length <= capacity
        )
        bin_index, offset = packer.place(length)
        levels += [0] * (bin_index == len(levels))
        assert offset == levels[bin_index]
        levels[bin_index] += length
        assert sum_of_squares(levels) == min_cost


def test_edge_case_rows_are_fully_packed_regardless_of_order_and_partitioning(spark):
    def pack(docs):
        return pack_documents(
            docs,
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            EOS_TOKEN_ID,
            512,
            documents_per_lane=7,
        )

    docs = make_documents_df(spark, odd_rows())
    pieces = pack(
        corpus.with_conflicting_columns(docs, "ids start length lane offset")
    ).collect()
    expected = [
        (doc_id, byte_offset // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
        for doc_id, ids in ((doc_id, library_ids(text)) for doc_id, text in odd_rows())
        for byte_offset in range(0, len(ids), 2048)
        for piece in [ids[byte_offset : byte_offset + 2048]]
    ]
    assert_rows((piece[:5] for piece in pieces), expected)
    assert_contiguous_sequences(pieces, 512)
    assert_rows(pack(make_documents_df(spark, odd_rows()[::-1], partitions=1)), pieces)


def test_sequences_contain_pieces_followed_by_padding(spark):
    rng = random.Random(3)
    rows = [(doc_id, prose(rng, rng.randrange(40))) for doc_id in range(30)]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
        64,
        True,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 64).collect()
    }
    for piece in packed_df.collect():
        expected_ids = library_ids(rows[piece.doc_id][1])[4 * piece.start :][
            : 4 * piece.length
        ]
        assert (
            sequences[piece.sequence_id]
            .ids[4 * piece.offset :]
            .startswith(expected_ids)
        )
    for _, lengths, ids in sequences.values():
        padding = 0 if sum(lengths).bit_count() == 1 else 64 - sum(lengths)
        assert ids[4 * sum(lengths) :] == b"\x07\0\0\0" * padding


def test_generated_corpus_has_low_padding_overhead(spark, sample_dir):
    lengths = assert_contiguous_sequences(
        packed_pieces(spark, sample_dir).collect(), 4096
    )
    assert sum(lengths) > 0.93 * 4096 * len(lengths)
