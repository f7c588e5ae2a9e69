import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pacelake.llm import tokens
from pacelake.llm.inputs import load_default_encoder
from pacelake.llm.tokens import Encoder, resolve_vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose

PIECES = [
    *"  \n\t\xa0\x85\u2003\u1680\u3000\x1c",
    "the",
    "é",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "語",
    "<|endoftext|>",
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def forgetful_encoder():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_WORDS", 0)
        yield load_default_encoder()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=30).map("".join) | st.text(),
        max_size=4,
    )
)
@example(EDGE_CASE_TEXTS[1:])
@example(["a\n", " ", "x", "it", "'s", ",", "."])
def test_per_word_encoding_matches_full_text_encoding(
    forgetful_encoder, plain_ids, texts
):
    assert encode_to_lists(forgetful_encoder, texts) == list(map(plain_ids, texts))


def test_special_token_maps_to_its_id_unless_spell_special_is_set(encoder):
    assert encode_to_lists(encoder, ["a <|endoftext|> b", "a b"]) == [
        [64, 220, 50256, 275, 1],
        [64, 275, 1],
    ]
    (literal_ids,) = encode_to_lists(
        Encoder(resolve_vocabulary_path("byte_bpe_50k.json"), 1, spell_special=True),
        ["a <|endoftext|> b"],
    )
    assert len(literal_ids) == 10 and 50256 not in literal_ids


def test_full_word_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    encoder = load_default_encoder()
    for text in (make_prose(300, seed) for seed in (1, 2, 1)):
        assert encode_to_lists(encoder, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    texts = ["Some  Words, here", ""]
    expected = [
        [*encoding.ids, 49407]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_to_lists(Encoder(path, end_id=49407), texts) == expected
