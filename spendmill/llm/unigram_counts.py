"""Count unigram tokenizer tokens without materializing them.

Counts match the `tokenizers` library's Unigram model with the Metaspace pre-tokenizer: each word
is prefixed with the space marker and segmented into the pieces with the highest total score. Ties
prefer the longer final piece. Special tokens such as `<s>` are treated as plain text, and no
normalization is applied.
"""

from dataclasses import dataclass, field
from functools import lru_cache, partial
from math import inf
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spendmill.llm.documents import doc_id
from spendmill.llm.word_memo import WordCache
from spendmill.llm.words import EncodedWords
from spendmill.llm.workers import apply_text_udf

SPACE_MARK = "▁"

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces and their scores.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte. Otherwise,
    consecutive unknown characters count as a single token.
    """

    pieces: tuple[tuple[str, float], ...] = field(repr=False)
    byte_fallback: bool = False

    @classmethod
    def read(cls, path: str) -> Self:
        """Load pieces and scores from a SentencePiece model file, excluding special pieces."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in normal_ids)
        return cls(pieces, byte_fallback=any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` for every input row, including duplicates and null IDs.

    Null or empty texts have 0 tokens. Texts and words are never truncated. Other columns are
    ignored, and empty input produces an empty DataFrame.
    """
    count = apply_text_udf(
        docs.sparkSession, partial(count_in_texts, vocabulary=vocabulary), "long"
    )
    return docs.select(doc_id(), count.alias("n_tokens"))


def count_in_texts(texts: pa.Array, vocabulary: UnigramVocabulary) -> pa.Array:
    """Return the token count of each text, segmenting each distinct word only once."""
    spaced = pc.replace_substring(texts, SPACE_MARK, " ")
    needs_prefix = pc.and_not(pc.not_equal(spaced, ""), pc.starts_with(spaced, " "))
    spaced = pc.if_else(needs_prefix, pc.utf8_replace_slice(spaced, 0, 0, " "), spaced)
    marked = pc.replace_substring(spaced, " ", f" {SPACE_MARK}")
    words = EncodedWords.of_lists(pc.split_pattern(marked, " "))
    token_counts = (
        _get_token_count_cache(vocabulary)(words.vocabulary)
        .cast(pa.string())
        .cast(pa.int64())
    )
    return pa.array(words.total(token_counts.to_numpy()[words.codes]))


class _Viterbi:
    """Viterbi search that tracks the best score and token count per prefix, with no backpointers."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = (
            min(score for _, score in vocabulary.pieces) - _UNKNOWN_PENALTY
        )
        self._characters = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()

    def count(self, word: str) -> int:
        best_scores = [0.0] + [-inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_end = None
        for last_index, (length, score, is_known) in self._steps(word):
            end = last_index + 1
            start = end - length
            if (total_score := best_scores[start] + score) <= best_scores[end]:
                continue
            if is_known:
                added_tokens = 1
            elif self._byte_fallback:
                added_tokens = len(word[last_index].encode())
            else:
                added_tokens = int(unknown_end != start)
                unknown_end = end
            best_scores[end], counts[end] = total_score, counts[start] + added_tokens
        return counts[-1]

    def _steps(self, word: str):
        """Return all matches by end position, longest first. Tie-breaking relies on this order."""
        matches = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown_piece = 1, self._unknown_score, False
        unknown = [
            (i, unknown_piece)
            for i, char in enumerate(word)
            if char not in self._characters
        ]
        return sorted([*matches, *unknown], key=lambda match: match[0])


@lru_cache(maxsize=2)
def _get_token_count_cache(vocabulary: UnigramVocabulary) -> WordCache:
    """Return a cache of per-word token counts, encoded as decimal strings."""
    count = _Viterbi(vocabulary).count
    return WordCache(
        lambda words: pa.array([str(count(word)) for word in words.to_pylist()])
    )
