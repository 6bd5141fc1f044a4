import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickodds.llm.batches import split_batch
from clickodds.llm.words import ALPHANUMERIC_LOWER, Words, hash_runs
from tests.llm.samples import LOWER, EDGE_CASE_TEXTS, spaced_words, windows

texts = st.lists(
    st.none() | st.text("abAB1 .\n\té新\x00", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(texts)
def test_word_splitting_matches_reference_regexes(batch):
    column = pa.array(["skipped", *batch], pa.string())[1:]
    words = Words(column)
    assert words.strings.to_pylist() == [
        word for text in batch for word in spaced_words(text)
    ]
    assert words.counts.tolist() == [len(spaced_words(text)) for text in batch]
    lowercase_text = " ".join(text or "" for text in batch).translate(LOWER)
    expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    assert Words(column, ALPHANUMERIC_LOWER).strings.to_pylist() == expected


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(batch, ngram_size):
    batch = [
        *batch,
        "aaaaaaaab aaaaaaaac baaaaaaaa aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa a a\x00",
    ]
    words = Words(pa.array(batch, pa.string()))
    starts = words.windows(ngram_size)
    hashes = hash_runs(words.hashes(), starts, starts + ngram_size).tolist()
    ngrams = [
        ngram for text in batch for ngram in windows(spaced_words(text), ngram_size)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_split_batch_preserves_rows_and_order():
    batch = pa.record_batch(
        {"text": EDGE_CASE_TEXTS, "id": np.arange(len(EDGE_CASE_TEXTS))}
    )
    chunks = list(split_batch(batch, 100))
    assert len(chunks) > 2
    assert pa.Table.from_batches(chunks).to_pylist() == batch.to_pylist()
