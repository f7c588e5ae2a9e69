from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import WhitespaceSplit

from pacelake.llm import jobs
from pacelake.llm.inputs import read_table
from pacelake.llm.tokens import resolve_vocabulary_path
from pacelake.llm.wordpiece import (
    PieceAutomaton,
    count_wordpieces,
    read_wordpiece_vocab,
)
from tests.builders import values
from tests.llm.texts import documents

PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=14)


def count_greedy_tokens(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count, pieces = 0, initial_pieces
    while word:
        match_length = max(
            (len(piece) for piece in pieces if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        count, word, pieces = count + 1, word[match_length:], continuation_pieces
    return count


@settings(max_examples=500)
@given(
    PIECES,
    PIECES,
    st.booleans(),
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_counts_match_greedy_longest_match_reference(
    initial_pieces, continuation_pieces, include_alphabet, words
):
    if include_alphabet:
        initial_pieces = initial_pieces | set("abé")
        continuation_pieces = continuation_pieces | set("abé")
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.count(word.encode()) == count_greedy_tokens(
            word, initial_pieces, continuation_pieces
        )


def test_counts_unknown_and_very_long_words_with_text_vocab(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "\n".join(["un", "a", "##a", "##able", "##" + "a" * 500 + "b"])
    )
    docs_df = documents(spark, ["unable able\nun", "a" * 1_000_000, None])
    counts_df = count_wordpieces(
        docs_df, PieceAutomaton.from_file(str(tmp_path / "vocab.txt"))
    )
    assert values(counts_df, *counts_df.columns) == [
        (0, 3, 4, 1),
        (1, 1, 1_000_000, 0),
        (2, 0, 0, 0),
    ]


def test_sample_token_counts_match_wordpiece_tokenizer(spark, sample_dir):
    initial_pieces, continuation_pieces = read_wordpiece_vocab(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )
    pieces = ["[UNK]", *initial_pieces, *(f"▁{piece}" for piece in continuation_pieces)]
    vocabulary = dict(zip(pieces, range(len(pieces))))
    tokenizer = Tokenizer(
        WordPiece(
            vocabulary, continuing_subword_prefix="▁", max_input_chars_per_word=9999
        )
    )
    tokenizer.pre_tokenizer = WhitespaceSplit()
    texts = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, len(tokenizer.encode(text).ids)) for doc_id, text in texts]
    assert (
        values(jobs.word_piece_counts(spark, sample_dir), "doc_id", "n_tokens")
        == expected
    )
