"""Suffix arrays and common prefixes against plain sorting."""

import random

import numpy as np
import pytest

from vendorlens.llm.suffix_array import shares_prefix, suffix_array


@pytest.mark.parametrize("seed", range(60))
def test_order_against_sorting(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"ab" if seed % 3 else b"\x00abc\xff", k=rng.choice((1, 2, 3, 40, 400))))
    if seed % 4 == 0:
        text = text * 3 + b"a" * 70 + text
    array = suffix_array(np.frombuffer(text, np.uint8), len(text) + 1)
    assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = shares_prefix(np.frombuffer(text, np.uint8), array, 9)
    for a, b in zip(array, array[1:]):
        assert shared[b] == (len(text) - max(a, b) >= 9 and text[a:a + 9] == text[b:b + 9])


def test_depth_limits_the_order():
    text = bytes(random.Random(1).choices(b"abc", k=300)) * 9
    array = suffix_array(np.frombuffer(text, np.uint8), 20)
    prefixes = [text[i:i + 20] for i in array]
    assert prefixes == sorted(prefixes) and sorted(array) == list(range(len(text)))
