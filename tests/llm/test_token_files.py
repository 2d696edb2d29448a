import itertools

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermill.llm import rans
from ordermill.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import to_utf8

TEXT_FRAGMENTS = [
    *"The cat 's 'll . , ( !? 42 e\u0301 Σ <|endoftext|>".split(),
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
]


def reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def assert_encodes_like(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(to_utf8(texts))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [1, 31, 256, 257, 5000])
@pytest.mark.parametrize("distinct", [1, 2, 200_000])
def test_streams_round_trip(count, distinct):
    ids = np.random.default_rng(count).integers(0, distinct, count)
    assert np.array_equal(rans.decode(rans.encode(ids, block_ids=256)), ids)


def test_compressed_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.3, 500_000) % 1000
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert (
        8 * len(rans.encode(ids))
        < 1.05 * len(ids) * -(probabilities * np.log2(probabilities)).sum()
    )


def test_corruption_is_detected_and_other_blocks_remain_readable():
    ids = np.random.default_rng(0).integers(0, 50, 4096)
    stream = rans.encode(ids, block_ids=1024)

    def flip_bit(offset):
        return stream[:offset] + bytes([stream[offset] ^ 16]) + stream[offset + 1 :]

    for corrupted in (
        b"",
        stream[:40],
        stream[:-400],
        *map(flip_bit, [0, 5, 17, 30, 600, len(stream) - 400]),
    ):
        with pytest.raises(rans.CorruptStreamError):
            rans.decode(corrupted)
    assert np.array_equal(
        rans.decode(flip_bit(len(stream) - 400), slice(1, 3)), ids[1024:3072]
    )
