"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from sokolens.llm import tokenizer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, token_ids

EDGE_CASE_FRAGMENTS = [
    *"aZé'sİΣ1.,!\x00\u0301\u00a0\u2028\x1c\x85\N{FIRE}",
    *" \t\n\r\x0b\x0c",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_match_full_text_encoding_under_cache_eviction(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 50)
    encoder = tokenizer.TextEncoder(
        Path(tokenizer.tokenizer_file(vocabulary)).read_text(encoding="utf-8")
    )
    rng = Random(0)
    batches = [
        [text for _, text in EDGE_CASE_DOCUMENTS],
        [None],
        ["plain words only"] * 3,
    ]
    for alphabet in (
        EDGE_CASE_FRAGMENTS,
        [fragment for fragment in EDGE_CASE_FRAGMENTS if fragment != "\x00"],
    ) * 2:
        batches.append(
            ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(200)]
        )

    for texts in batches:
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [token_ids(text, vocabulary) for text in texts]
        assert counts.tolist() == list(map(len, expected))
        assert ids.tolist() == [token for tokens in expected for token in tokens]
