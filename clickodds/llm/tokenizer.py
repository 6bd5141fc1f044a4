"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickodds.llm.batches import from_binaries, to_binaries
from clickodds.llm.words import SPACE, byte_class

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each distinct word is looked up once per batch, so larger batches need fewer lookups overall.
TOKENIZER_BATCH_BYTES = 2**22
WORD_CACHE_SIZE = 600_000

LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
MAX_CACHED_WORD_LENGTH = 32
ASCII_LETTER = np.frombuffer(byte_class("[A-Za-z]"), bool)
WORD_END_BYTES = byte_class(r"[ \n.,;:!?#$%&*]")
# UTF-8 leading bytes that never start a whitespace character in any script.
WORD_START_BYTES = np.frombuffer(byte_class(r"[\x21-\x7E\xC3-\xE0\xE4-\xF4]"), bool)
# Detects vocabularies that merge across spaces and punctuation or split within runs of letters:
# for those, the per-word and full-text encodings of this text differ.
PROBE_TEXT = " It's  one of the\n\n \tbest, isn't it? 1 000 ÉtéÇa  iPhones in New York.So C#; AT&T!\n"


class TextEncoder:
    """Produces the same ids as the library's full-text encoding, without adding special tokens.

    Most vocabularies start a new token at the space before a word and at the punctuation after it.
    For those, each distinct word is encoded once and cached, which is several times faster than
    encoding the full text. Other vocabularies fall back to full-text encoding.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = (
            self._by_word(texts) if self._keeps_words_apart else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = pa.array(
            [
                PROBE_TEXT,
                *(f"a {token.content} b{token.content}." for token in added_tokens),
            ]
        )
        return np.array_equal(self._by_word(probes)[0], self._whole(probes)[0])

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map each Latin letter and a leading space to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            parts = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer
                else [(text, None)]
            )
            return "".join(part for part, _ in parts)

        letters = filter(LATIN_WORD.fullmatch, map(chr, range(256)))
        space_prefix = preprocess(" a").removesuffix(preprocess("a"))
        return {
            SPACE: space_prefix,
            **{ord(letter): preprocess(letter) for letter in letters},
        }

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._text_ids(text) for text in texts.to_pylist()]
        return from_binaries(pa.array(encoded, pa.large_binary()), TOKEN_ID_DTYPE)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binaries(texts, np.uint8)
        candidates = 1 + np.flatnonzero(
            np.frombuffer(data[1:-1].tobytes().translate(WORD_END_BYTES), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        before_word = WORD_START_BYTES[data[candidates + 1]]
        after_word = ASCII_LETTER[data[candidates - 1]]
        is_boundary[candidates] = np.where(
            data[candidates] == SPACE, before_word, after_word
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            to_binaries(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        get_cached = self._known.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [get_cached(word) or self._word_ids(word) for word in distinct_words]
        ids_per_word = pa.array(encoded, pa.large_binary()).take(words.indices)
        ids, offsets = from_binaries(ids_per_word, TOKEN_ID_DTYPE)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _word_ids(self, word: str) -> bytes:
        if LATIN_WORD.fullmatch(word):
            tokens = self._tokenizer.model.tokenize(word.translate(self._spelling))
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = self._text_ids(word)
        if len(self._known) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _text_ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class SharedEncoder:
    """A broadcast ``TextEncoder``. Each worker builds one and reuses its cache across tasks."""

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        definition = Path(vocabulary_file).read_text("utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts, end_id)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
