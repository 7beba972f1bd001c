"""Tests for the vectorised word tokeniser against a Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.words import Words, slices_by_size
from tests.llm.corpus import split_into_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é\U0001f600 \n\x0b\x1c\xa0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_into_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert words.spelled(np.arange(len(expected))).split(" ")[1:] == expected
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes().tolist())) == 100


@given(st.lists(st.integers(0, 30), max_size=20))
@settings(deadline=None)
def test_slices_cover_all_rows_within_size_limit(sizes):
    batches = [
        sizes[row_slice] for row_slice in slices_by_size(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < 10 for batch in batches)
