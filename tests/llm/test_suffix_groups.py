import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from brewlake.llm.suffix_groups import suffix_array


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_array_equals_sorted_suffixes(text):
    assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repetitive_and_gapped_texts():
    for text in ([5] * 300, [0, 9] * 150, [7, 2, 2] * 90, list(range(50)), list(range(50, 0, -1))):
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
