import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm import queries
from closebook.llm.token_counts import TokenCounter, count_merges, count_tokens
from closebook.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import make_edge_case_documents, make_documents_df, sorted_rows

FRAGMENTS = [*" \n\t\u00a0\u2003\x1c'aé1!", "  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter.from_file(path)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1


def test_sample_counts_match_reference_tokenizer(spark, sample, library_count):
    docs = queries.read(spark, sample, "documents").collect()
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            count := library_count(doc.text),
            count > 1024,
        )
        for doc in docs
    ]
    assert sorted_rows(queries.token_counts(spark, sample)) == sorted_rows(expected)


def test_edge_case_documents_and_empty_table(spark, path, library_count):
    rows = [
        *make_edge_case_documents(),
        (1, "ab" * 50_000),
        (2, "long text " * 300_000),
    ]
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert sorted_rows(
        count_tokens(make_documents_df(spark, rows), path)
    ) == sorted_rows(expected)
    assert count_tokens(make_documents_df(spark, []), path).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
