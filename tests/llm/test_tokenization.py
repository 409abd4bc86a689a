import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from taktwerk.llm import tokenization
from taktwerk.llm.tokenization import TaskEncoder, TextEncoder, unpack_ids

TEXT_FRAGMENTS = [
    *("the", "THE", "é", "à", "ß", "×", "я", "Ω", "日本", "😀", "12", "<|endoftext|>"),
    *(
        "'s",
        "'ll",
        "'",
        ".",
        ",",
        "!",
        "?",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "\x1c",
    ),
    *(
        "\x85",
        "\xa0",
        "\xad",
        "\u1680",
        "\u180e",
        "\u2003",
        "\u2028",
        "\u205f",
        "\u3000",
    ),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_KNOWN_WORDS", 3000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = TaskEncoder(TextEncoder(tokenizer_json, end_id=7))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(8)
    for n_texts in [1, *[500] * 8]:
        texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 30)) for n in range(n_texts)]
        packed = encoder.pack(pa.array(["skipped", *texts, None])[1:]).to_pylist()
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [unpack_ids(ids).tolist() for ids in packed] == [*expected, [7]]
