"""Repeated passages are found wherever they stand in a line, in any script."""

import random

import pytest

from stormline.llm import sentence_dedup


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def signs(rng, n):
    return [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n)]


@pytest.mark.parametrize(("make", "blank", "length"), [(words, " ", 70), (signs, "", 120)])
def test_passage_after_text_of_any_length(spark, make, blank, length):
    rng = random.Random(2)
    passage = make(rng, length)
    rows = [(k, blank.join([*make(rng, 30 + k), *passage, *make(rng, 20)])) for k in range(13)]
    found = sentence_dedup.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    middle = blank.join(passage[25:-25])
    assert found[0]["text"] == rows[0][1]
    for (_, text), r in zip(rows[1:], found[1:]):
        assert middle not in r["text"] and len(r["text"]) < len(text) - len(middle)
        assert r["text"].startswith(text[:20]) and r["text"].endswith(text[-10:])


def test_kept_text_is_unchanged():
    text = "  One two.\n\n\n three  four five.  six \n seven"
    _, starts = sentence_dedup.cut_sentences(text)
    marks = starts < 0
    assert sentence_dedup.drop_sentences(text, starts, marks) == text
    marks[1] = True
    assert sentence_dedup.drop_sentences(text, starts, marks) == "  One two.\nsix \n seven"
