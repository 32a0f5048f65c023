"""Tokenize text using a tokenizer file from the `tokenizers` library.

In Spark, token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from spendmill.llm.word_memo import WordCache
from spendmill.llm.words import EncodedWords, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_WORDS = (
    """Of THE it's it 's 12 3,4 e.g., a...b no.1 (so.) e \u0301 É 語 x,y end.""".split()
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. It is serialized with each task, so executors don't need the file."""

    definition: str = field(repr=False)

    @classmethod
    def read(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text lengths, appending `end_id` to each text if given."""
        ids, lengths = _get_encoder(self.definition).encode(texts)
        if end_id is None:
            return ids, lengths
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat id array into binary values of `lengths` ids each, without copying."""
    offsets = pa.array(lengths_to_offsets(lengths) * ID_TYPE.itemsize).cast(pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _WordLevelEncoder:
    """Caches token ids per distinct word, if that matches full-text tokenization on probe texts.

    This holds for tokenizers that ignore whitespace and case, and split words from punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # Words of a-z can skip normalization and pre-tokenization, which cost more than the model.
        self._bare_model = Tokenizer(tokenizer.model)
        self._bare_model.pre_tokenizer = WhitespaceSplit()
        self._memo = WordCache(self._new_word_ids)

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        words = [*_PROBE_WORDS, *added_tokens]
        separators = [*" \t\n\v\f\r", "  ", "\n\n"]
        probe = pa.array(
            [pad + sep.join(words) + pad for sep in separators for pad in ("", sep)]
        )
        is_equivalent = all(
            map(np.array_equal, self._by_words(probe), self._by_texts(probe))
        )
        self.encode = self._by_words if is_equivalent else self._by_texts

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = [
            _encode_text(self._tokenizer, text).tobytes() for text in texts.to_pylist()
        ]
        return _unpack_token_ids(pa.array(packed, pa.large_binary()))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.split(_separate_punctuation(texts))
        vocab = words.vocabulary
        normalized = pc.if_else(pc.ascii_is_alpha(vocab), pc.ascii_lower(vocab), vocab)
        ids, tokens_per_word = _unpack_token_ids(
            self._memo(normalized).take(words.codes)
        )
        return ids, words.total(tokens_per_word)

    def _new_word_ids(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        word_array = words.to_numpy(zero_copy_only=False)
        packed = np.empty(len(words), object)
        for mask, tokenizer in (is_alpha, self._bare_model), (
            ~is_alpha,
            self._tokenizer,
        ):
            packed[mask] = np.fromiter(
                _batch_encode_words(tokenizer, word_array[mask]), object
            )
        return pa.array(packed, pa.large_binary())


class _ByteLevelEncoder:
    """Caches token ids per distinct word, including its leading whitespace.

    The byte-level regex never matches across a visible character followed by a space and has no
    lookbehind, so splitting a text at those boundaries doesn't change its token ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._memo = WordCache(self._new_word_ids)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.of_lists(_split_before_spaces(texts))
        ids, tokens_per_word = _unpack_token_ids(
            self._memo(words.vocabulary).take(words.codes)
        )
        return ids, words.total(tokens_per_word)

    def _new_word_ids(self, words: pa.Array) -> pa.Array:
        packed = [
            array("I", encoding.ids).tobytes()
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(packed, pa.large_binary())


def _batch_encode_words(tokenizer: Tokenizer, words: Iterable[str]) -> Iterator[bytes]:
    """Yield packed ids per word, encoding separator-joined batches to amortize call overhead."""
    separator_ids = _encode_text(tokenizer, _SEPARATOR)
    for batch in batched(words, _WORDS_PER_CALL):
        ids = _encode_text(tokenizer, f" {_SEPARATOR} ".join(batch))
        separator_offsets = (
            np.flatnonzero(np.isin(ids, separator_ids, kind="sort")) * ids.itemsize
        )
        if len(separator_offsets) == len(batch) - 1:
            data, boundaries = ids.tobytes(), [
                -ids.itemsize,
                *separator_offsets.tolist(),
                None,
            ]
            yield from (
                data[start + ids.itemsize : end] for start, end in pairwise(boundaries)
            )
        else:
            yield from (_encode_text(tokenizer, word).tobytes() for word in batch)


def _encode_text(tokenizer: Tokenizer, text: str) -> array:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("I", encoding.ids)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows a lowercase ASCII letter."""
    offsets, data = _utf8_bytes(texts)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    buffers = offsets + np.searchsorted(positions, offsets), np.insert(
        data, positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _split_before_spaces(texts: pa.Array) -> pa.LargeListArray:
    """Split each text before every space that follows a visible ASCII character."""
    offsets, data = _utf8_bytes(texts)
    spaces = np.flatnonzero(data == ord(" "))
    spaces = spaces[(data[spaces - 1] >= ord("!")) & (data[spaces - 1] <= ord("~"))]
    splits = np.sort(np.concatenate([offsets, spaces]))
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, *map(pa.py_buffer, (splits, data))
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(splits, offsets), words)


def _utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the texts and their contiguous UTF-8 data buffer."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return offsets, np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize
    return np.frombuffer(packed.buffers()[2], np.uint32, lengths.sum()), lengths


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _WordLevelEncoder | _ByteLevelEncoder:
    # Each task has one core, so tokenizer threads would compete with other tasks for CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_cls = (
        _ByteLevelEncoder if _ByteLevelEncoder.suits(tokenizer) else _WordLevelEncoder
    )
    return encoder_cls(tokenizer)
