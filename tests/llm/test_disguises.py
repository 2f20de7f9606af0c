"""Insults in disguises made up for the tests."""

import numpy as np
import pytest

from stormline.llm import toxicity

PLAIN = "you are a stupid idiot and people say that the loser is an ass but this man is stupid too and not an idiot as you say "


@pytest.fixture(scope="module")
def plain():
    """Decoder under the letter statistics of one sentence."""
    kind = toxicity._CLASS[np.frombuffer((" " + PLAIN * 20).encode(), np.uint8)]
    counts = np.full((toxicity.CLASSES,) * 3, 0.01)
    np.add.at(counts, (kind[:-2], kind[1:-1], kind[2:]), 1)
    return toxicity._Plain(np.log(counts / counts.sum(axis=2, keepdims=True)))


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("an !diot", {"an", "idiot"}),
        ("idiot! (stupid)", {"idiot", "stupid"}),
        ("@$$", {"ass"}),
        ("stuupid", {"stupid"}),
        ("1" + "d" * 70 + "iot", {"idiot"}),
        ("i d ! o t", {"idiot"}),
        ("y o u i d i o t.", {"you", "idiot"}),
        ("i s s t u p i d", {"is", "stupid"}),
        ("s.t.u.p.1.d", {"stupid"}),
    ],
)
def test_disguised_words_are_read(plain, text, words):
    assert words <= toxicity.restored_words(text, plain)


def test_plain_words_and_numbers_stay(plain):
    assert toxicity.restored_words("the man, 2024 1 2 3 4!", plain) >= {"the", "man", "2024"}
    assert plain["stupid!"] == plain["stupid"] == ("stupid",)
