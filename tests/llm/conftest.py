"""Reference tokenizer fixture for the tokenization tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from skyweave.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
