"""Encode documents as token ids using a ``tokenizers`` tokenizer file.

Most tokenizers never merge across the space before a word, and most words recur. Texts are therefore split at those
spaces and before trailing punctuation, and each worker tokenizes only the words missing from its cache, concatenating
many of them into each input string.
"""

import os
import string
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import batched, chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tradeloom.llm import arrays

ID_TYPE = np.dtype("<u4")

# Larger chunks of text have a lower ratio of distinct words.
PORTION_BYTES = 2**21

_MAX_REMEMBERED_BYTES = 2**26
_WORDS_PER_CALL = 4096
_WORDS_PER_STRING = 64
_SEPARATOR = "\0"
_PROBE = "A probe,  it's 12 345 \n\n lines.\nOf (odd)\t text   é ſ 語 語 !? end "

# Possible UTF-8 leading bytes of whitespace characters, plus the control characters.
_MAY_BEGIN_SPACE = [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts on executors, without special tokens, and appends ``end_id`` to each.

    Only the driver reads the tokenizer file. Texts are encoded unsplit if ``split_words`` is false, or if splitting
    changes the token ids of a probe text, as it does with a tokenizer that marks the start of its input.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, split_words: bool = True
    ):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        self.end_id = end_id
        self.max_id = max(end_id, *tokenizer.get_vocab().values())
        # Added tokens are split off first, so unlike words they do not include the preceding space.
        added_first_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        is_word_start = ~np.isin(np.arange(256), _MAY_BEGIN_SPACE + added_first_bytes)
        punctuation = _find_splittable_punctuation(tokenizer)
        probe_words = _split_texts(pa.array([_PROBE]), is_word_start, punctuation)[
            0
        ].cast(pa.large_string())
        ids_match = np.array_equal(
            _encode(tokenizer, probe_words)[0],
            _encode(tokenizer, pa.array([_PROBE]))[0],
        )
        self._begins_word = is_word_start & (split_words and ids_match)
        self._marks = punctuation if split_words and ids_match else b""
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._job = uuid4().hex

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        words, word_offsets = _split_texts(texts, self._begins_word, self._marks)
        dict_encoded = words.dictionary_encode()
        cached_ids = _get_worker_cache(self._job, self._definition.value).ids_of(
            dict_encoded.dictionary
        )
        data, byte_offsets = arrays.get_binary_buffers(
            cached_ids.take(dict_encoded.indices)
        )
        offsets = byte_offsets[word_offsets] // ID_TYPE.itemsize
        return np.insert(
            data.view(ID_TYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


class _BulkTokenizer:
    """Encodes many words per string, since the tokenizer's per-string overhead is about the cost of encoding a word.

    Words are delimited by an added token, which the tokenizer splits off before any other processing.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._joining = _load_tokenizer(tokenizer_json)
        probe = pa.array([*_PROBE.split(" "), _PROBE])
        expected = _encode(self._joining, probe)
        separator_unused = self._joining.token_to_id(_SEPARATOR) is None
        self._joining.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._can_join = separator_unused and all(
            map(np.array_equal, self._encode_joined(probe), expected)
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently and return the flattened token ids and per-word offsets."""
        if (
            self._can_join
            and ord(_SEPARATOR) not in arrays.get_binary_buffers(words)[0]
        ):
            return self._encode_joined(words)
        return _encode(self._plain, words)

    @cached_property
    def _plain(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = batched(words.to_pylist(), _WORDS_PER_STRING)
        ids, _ = _encode(
            self._joining,
            pa.array([_SEPARATOR.join([*batch, ""]) for batch in batches], words.type),
        )
        separator_indices = np.flatnonzero(ids == self._joining.token_to_id(_SEPARATOR))
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


class _WordTokenCache:
    """Per-worker cache of token ids, keyed by word hash. It is cleared when it exceeds the size limit."""

    def __init__(self, tokenizer: _BulkTokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The words must be distinct."""
        if self._ids.nbytes + 3 * self._hashes.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        data, offsets = arrays.get_binary_buffers(words)
        hashes = arrays.hash_byte_spans(data, offsets[:-1], offsets[1:])
        sort_order = np.argsort(hashes)
        cache_misses = sort_order[arrays.find(self._hashes, hashes[sort_order]) < 0]
        self._learn(
            hashes[cache_misses], words.take(cache_misses).cast(pa.large_string())
        )
        entry_indices = np.empty(len(words), np.int64)
        entry_indices[sort_order] = self._entries[
            np.searchsorted(self._hashes, hashes[sort_order])
        ]
        return arrays.to_binary_array(self._ids, self._offsets).take(entry_indices)

    def _learn(self, sorted_hashes: np.ndarray, words: pa.Array) -> None:
        ids, offsets = self._tokenizer.encode(words)
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._entries = np.insert(
            self._entries, insert_positions, len(self._entries) + np.arange(len(words))
        )
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def _get_worker_cache(job: str, tokenizer_json: str) -> _WordTokenCache:
    """Return this worker's cache, shared by all of the job's tasks that run on it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordTokenCache(_BulkTokenizer(tokenizer_json))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_splittable_punctuation(tokenizer: Tokenizer) -> bytes:
    """Return the punctuation that the tokenizer splits from a preceding letter and encodes independently of it."""
    if tokenizer.pre_tokenizer is None:
        return b""
    added = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def is_splittable(char: str) -> bool:
        spans = [
            span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(f"word{char}")
        ]
        segments = ["word", f"{char}s", char * 2]
        split_ids, joined_ids = (
            _encode(tokenizer, pa.array(texts))[0]
            for texts in (segments, ["".join(segments)])
        )
        return spans == [(0, 4), (4, 5)] and np.array_equal(split_ids, joined_ids)

    # Exclude the apostrophe: some tokenizers keep it attached to the word, but only before certain suffixes.
    return "".join(
        char
        for char in string.punctuation
        if char not in f"'{added}" and is_splittable(char)
    ).encode()


def _split_texts(
    texts: pa.Array, is_word_start: np.ndarray, punctuation: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return the segments and per-text offsets into them.

    A segment starts at each space or newline before a word, and at each ``punctuation`` byte that follows a letter.
    """
    data, text_offsets = arrays.get_binary_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[space_indices] = is_word_start[data[space_indices + 1]]
    # Do not split at whitespace in a text's last byte: the following word belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_punctuation = (
        data[1:].tobytes().translate(bytes(byte in punctuation for byte in range(256)))
    )
    before_punctuation = np.flatnonzero(np.frombuffer(is_punctuation, bool))
    is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, text_offsets
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    token_counts = []

    def iter_token_ids() -> Iterator[list[int]]:
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            token_counts.extend(map(len, encoded))
            yield from encoded

    ids = np.fromiter(chain.from_iterable(iter_token_ids()), ID_TYPE)
    return ids, arrays.counts_to_offsets(np.array(token_counts, np.int64))
