import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from regsift.llm import bpe


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)))
