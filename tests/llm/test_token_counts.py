import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from foldcraft.llm import jobs
from foldcraft.llm.tables import resolve_vocabulary_path
from foldcraft.llm.token_counts import (
    LongestMatchAutomaton,
    load_word_pieces,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_pandas, read_raw_table, rows

PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=25)


def count_greedy_wordpieces(word, initial_pieces, continuation_pieces):
    n_pieces, start, max_len = (
        0,
        0,
        max(map(len, initial_pieces | continuation_pieces), default=0),
    )
    while start < len(word):
        vocab = continuation_pieces if start else initial_pieces
        ends = [
            end
            for end in range(start + 1, min(start + max_len, len(word)) + 1)
            if word[start:end] in vocab
        ]
        if not ends:
            return 0
        n_pieces, start = n_pieces + 1, ends[-1]
    return n_pieces


@settings(max_examples=300, deadline=None, database=None)
@given(PIECES, PIECES, st.lists(st.text("abé", max_size=12), max_size=20))
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    initial_pieces, continuation_pieces = initial_pieces | {
        "a"
    }, continuation_pieces | {"b"}
    automaton = LongestMatchAutomaton.of(initial_pieces, continuation_pieces)
    assert list(map(automaton.count, words)) == [
        count_greedy_wordpieces(word, initial_pieces, continuation_pieces)
        for word in words
    ]


@pytest.mark.parametrize("name", ["vocab.txt", "tokenizer.json"])
def test_counts_from_wordpiece_files_match_tokenizers_library(tmp_path, name):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "#"]
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    (tmp_path / name).write_text(
        Tokenizer(model).to_str() if name.endswith("json") else "\n".join(pieces) + "\n"
    )
    automaton = load_word_pieces(tmp_path / name)
    for word in ("abcdz", "abcz", "abcd", "abcdx", "abcdyb", "##b", "##bc", "#", "##"):
        assert (automaton.count(word) or 1) == len(model.tokenize(word))


def test_token_counts_handle_edge_case_rows(spark):
    initial_pieces = {"one", "o", "w", "x", "w1"}
    continuation_pieces = {"xxx", "x", *"012345678"}
    texts = EDGE_CASE_TEXTS * 2
    docs = with_conflicting_columns(create_documents_df(spark, texts), "n_tokens")
    counts_df = with_token_counts(
        docs, LongestMatchAutomaton.of(initial_pieces, continuation_pieces)
    )
    counts_per_doc = [
        [
            count_greedy_wordpieces(word, initial_pieces, continuation_pieces)
            for word in split_words(text)
        ]
        for text in texts
    ]
    expected = [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in enumerate(counts_per_doc)
    ]
    assert (
        rows(counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")) == expected
    )
    assert (
        with_token_counts(docs.limit(0), LongestMatchAutomaton.of([], [])).collect()
        == []
    )


def test_job_counts_tokens_for_every_word(spark, tiny_dir):
    automaton = load_word_pieces(resolve_vocabulary_path(jobs.WORD_PIECE_FILE))
    assert (automaton.count("the"), automaton.count("houses,")) == (1, 2)
    result = to_sorted_pandas(jobs.word_piece_counts(spark, tiny_dir)).merge(
        read_raw_table(tiny_dir, "documents")
    )
    assert list(result.n_tokens) == [
        sum(automaton.count(word) or 1 for word in split_words(text))
        for text in result.text
    ]
