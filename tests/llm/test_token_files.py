import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from clickodds.llm import rans
from clickodds.llm.queries import token_file_round_trip
from clickodds.llm.token_files import read_token_files, write_token_files
from clickodds.llm.tokenizer import TextEncoder, vocabulary_path
from tests.llm.samples import EDGE_CASE_TEXTS, with_edge_cases, make_documents, prose
from tests.support import data_dir, rows

PIECES = [*"aZéÀßÿ×1 .,;:!?#$%&*'\n\t\r  ́Σ新🙂<|_", "'s", "  ", "<|endoftext|>"]


def reference_token_ids(tokenizer, text, eos_id):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts), 7)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(tokenizer, text, 7) for text in texts]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array(["So it is. Yes"]), 0)
    assert ids.tolist() == reference_token_ids(tokenizer, "So it is. Yes", 0)


@pytest.mark.parametrize("length", [1, 33, rans.BLOCK_IDS, 3 * rans.BLOCK_IDS + 1])
@pytest.mark.parametrize("symbols", [1, 2, 200_000])
def test_rans_round_trips_full_and_partial_ranges(length, symbols):
    ids = (np.random.default_rng(length).zipf(1.2, length) % symbols).astype("<u4")
    encoded = rans.encode(ids)
    assert np.array_equal(rans.decode(encoded, 0, length), ids)
    assert np.array_equal(rans.decode(encoded, length // 2, length), ids[length // 2 :])


def test_encoded_size_is_within_one_percent_of_entropy():
    ids = (np.random.default_rng(0).zipf(1.3, 400_000) % 30_000).astype("<u4")
    counts = np.unique(ids, return_counts=True)[1]
    assert 32 * len(rans.encode(ids).words) < 1.01 * -counts @ np.log2(
        counts / len(ids)
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).integers(0, 999, 3 * rans.BLOCK_IDS).astype("<u4")
    encoded = rans.encode(ids)
    # Flip one bit to simulate corruption.
    words = encoded.words.copy()
    words[encoded.word_offsets[1] + 5] ^= 1 << 15
    corrupted = replace(encoded, words=words)
    with pytest.raises(rans.CorruptDataError, match="block 1"):
        rans.decode(corrupted, 0, len(ids))
    last_block_start = 2 * rans.BLOCK_IDS
    assert np.array_equal(
        rans.decode(corrupted, last_block_start, len(ids)), ids[last_block_start:]
    )


def test_token_files_round_trip_all_documents_in_order(spark, output):
    vocab_path = vocabulary_path("word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, *(prose(40 * i, i) for i in range(30)), prose(30_000, 1)]
    text_by_id = {(5 - i) * 2**33: text for i, text in enumerate(texts)}
    docs = make_documents(spark, text_by_id)
    write_token_files(
        with_edge_cases(docs.union(docs.filter("doc_id = 0"))),
        output,
        vocab_path,
        1,
        3000,
    )

    tokenizer = Tokenizer.from_file(vocab_path)
    doc_ids = sorted([*text_by_id, 0])
    token_arrays = [
        np.array(reference_token_ids(tokenizer, text_by_id[doc_id], 1), "<u4")
        for doc_id in doc_ids
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids.tobytes())
        for doc_id, offset, ids in zip(doc_ids, offsets, token_arrays)
    ]
    assert rows(read_token_files(spark, output)) == expected
    assert (
        rows(read_token_files(spark, output, (doc_ids[7] - 1, doc_ids[9])))
        == expected[7:10]
    )

    # Overwrite the start of the encoded words to simulate corruption.
    corrupted_words = F.overlay("words", F.lit(b"junk"), 1)
    spark.read.parquet(output).withColumn("words", corrupted_words).write.parquet(
        f"{output}_damaged"
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{output}_damaged").collect()


def test_token_files_round_trip_empty_input(spark, output):
    write_token_files(
        make_documents(spark, []), output, vocabulary_path("word_bpe_49k.json"), 1
    )
    assert rows(read_token_files(spark, output)) == []


def test_round_trip_query_matches_reference_tokenizer(spark, many_tasks):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    docs = (
        pq.read_table(f"{data_dir('sf0.001')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected, offset = [], 0
    for doc in docs:
        ids = np.array(reference_token_ids(tokenizer, doc["text"], 1), "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(token_file_round_trip(spark, data_dir("sf0.001"))) == expected
