import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from spendmill.llm.queries import PIECE_VOCABULARY, unigram_token_counts
from spendmill.llm.tokenizing import resolve_tokenizer_path
from spendmill.llm.unigram_counts import UnigramVocabulary, count_in_texts, count_tokens
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_sorted


def reference_token_counts(
    vocabulary: UnigramVocabulary, texts: list[str | None]
) -> list[int]:
    min_score = min(score for _, score in vocabulary.pieces)
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * vocabulary.byte_fallback)),
    ]
    pieces = [*((piece, min_score) for piece in special_tokens), *vocabulary.pieces]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = Metaspace()
    return [len(tokenizer.encode(text or "")) for text in texts]


def expected_rows(vocabulary: UnigramVocabulary, rows: list[tuple]) -> list[tuple]:
    counts = reference_token_counts(vocabulary, [text for _, text, _ in rows])
    return [(row[0], count) for row, count in zip(rows, counts)]


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.read(resolve_tokenizer_path(PIECE_VOCABULARY))


@settings(deadline=None, database=None, derandomize=True, max_examples=600)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.booleans(),
    st.lists(st.text("aaabbé語 ▁\n", max_size=14), max_size=6),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    pieces = tuple((piece, float(score)) for piece, score in scores.items())
    vocabulary = UnigramVocabulary(pieces, byte_fallback)
    actual = count_in_texts(pa.array(texts, pa.string()), vocabulary)
    assert actual.to_pylist() == reference_token_counts(vocabulary, texts)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    pieces = (
        ("▁", -1.0),
        ("a", -1.0),
        ("bc", -2.0),
        ("▁ab", -3.0),
        ("c", -1.0),
        ("b", -9.0),
    )
    assert count_in_texts(pa.array(["abc"]), UnigramVocabulary(pieces)).to_pylist() == [
        3
    ]


def test_counts_tokens_for_every_row(spark, rows, vocabulary):
    actual_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(collect_sorted(actual_df), expected_rows(vocabulary, rows))


def test_query_matches_reference_tokenizer(
    spark, sample_folder, sample_rows, vocabulary
):
    actual_df = unigram_token_counts(spark, sample_folder)
    assert_same_rows(collect_sorted(actual_df), expected_rows(vocabulary, sample_rows))
