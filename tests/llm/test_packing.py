import zlib

import numpy as np
import pytest
from ordermill.llm.packing import pack_vectors


def test_packs_complementary_items_and_rejects_oversized_items():
    assert pack_vectors(
        np.array([[4, 1], [4, 1], [1, 4], [1, 4]] * 2), np.array([10, 10])
    ) == [
        [0, 2, 1, 3],
        [4, 6, 5, 7],
    ]
    with pytest.raises(ValueError, match="exceeds"):
        pack_vectors(np.array([[11]]), np.array([10]))
