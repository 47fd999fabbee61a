import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """The folder with the vocabulary files."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
