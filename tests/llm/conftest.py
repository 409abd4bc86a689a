import numpy as np
import pytest
from tokenizers import Tokenizer

from taktwerk.llm.tokenization import TextEncoder


@pytest.fixture(scope="session")
def encoder(spark):
    return TextEncoder.from_file(spark)


@pytest.fixture(scope="session")
def plain_ids(encoder):
    """Return a function that encodes text directly with the tokenizer and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(encoder.definition)

    def encode(text):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )

    return encode
