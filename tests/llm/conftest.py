from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from pacelake.llm.inputs import END_OF_DOCUMENT, load_default_encoder
from pacelake.llm.licenses import LicenseClassifier, train_license_classifier
from pacelake.llm.tokens import Encoder, resolve_vocabulary_path


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return load_default_encoder()


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a document's token IDs by passing its full text to the tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_OF_DOCUMENT,
    ]


@pytest.fixture(scope="session")
def license_classifier() -> LicenseClassifier:
    return train_license_classifier()
