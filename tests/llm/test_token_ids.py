"""Token ids of texts that share a batch, against calls of the tokenizer on each text alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bazaarlens.llm.tokens import PieceEncoder, default_tokenizer_path, tokenizer_json

BITS = ["a", "b", " ", "\n", "\n", "  ", "\t", "é", " ", "　", "я", "。", "<|endoftext|>", "x1", "'s", "!", "ß", "\r\n", "\x0b", "日本"]


def test_ids_do_not_depend_on_the_other_texts_of_a_batch():
    definition = tokenizer_json(default_tokenizer_path())
    library, draw = Tokenizer.from_str(definition), np.random.default_rng(2)
    texts = [["a\n", "\n\nb"], ["\n", " ", "", " x", "<|endoftext|>", "a<|endoftext|>\n"]]
    texts += [["".join(draw.choice(BITS, draw.integers(0, 9))) for _ in range(7)] for _ in range(1500)]
    own = PieceEncoder(definition)
    for number, batch in enumerate(texts):
        if number % 300 == 0:
            own = PieceEncoder(definition)
        ids, offsets = own.encode(pa.array(batch))
        expected = [library.encode(text, add_special_tokens=False).ids for text in batch]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected
