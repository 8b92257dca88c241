import os

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from rxtide.llm.bpe import BytePairCodec
from rxtide.llm.corpus import TOKENIZER_DIR_ENV_VAR, resolve_vocabulary_path
from rxtide.llm.jobs import TOKENIZER_FILE

settings.register_profile(
    "repeatable", derandomize=True, deadline=None, database=None, max_examples=200
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_file():
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR_ENV_VAR} is not set")
    return resolve_vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_tokenizer(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="session")
def codec(tokenizer_file):
    return BytePairCodec.from_json(tokenizer_file)
