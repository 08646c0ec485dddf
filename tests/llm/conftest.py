import os

import pytest

from stakefile.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
