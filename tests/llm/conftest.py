import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
