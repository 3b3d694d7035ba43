import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.bpe_vocabulary import load_vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, read_rows
from tests.support.compare import assert_same_rows

PIECES = [
    *"' s t re ve m ll d a 1 ! é 中 😀 <|endoftext|> <| |>".split(),
    *"  \n\xa0\x1c\x85\0",
]
RECENT_LETTERS = ["\u0558", "\u1c89"]
TEXTS = st.text() | st.lists(st.sampled_from(PIECES + RECENT_LETTERS)).map("".join)


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return load_vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def test_job_matches_reference_tokenizer(spark, sample_dir, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_rows(sample_dir, "documents"):
        token_ids = library.encode(row["text"]).ids
        digests = sha256(",".join(map(str, token_ids))), sha256(row["text"])
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1))
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    token_ids = bpe.encode_texts(pa.array(texts), vocabulary)
    assert token_ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert bpe.decode_ids(token_ids, vocabulary).to_pylist() == texts


@pytest.mark.parametrize("letters", ["a", " ", "=-", "0123456789", "etaoin", "中文字"])
def test_encodes_long_texts_without_word_boundaries(
    chance, vocabulary, library, letters
):
    text = "".join(chance.choices(letters, k=20_001))
    assert (
        bpe.encode_texts(pa.array([text]), vocabulary)[0].as_py()
        == library.encode(text).ids
    )


def test_splits_words_at_boundaries_no_token_can_span(vocabulary):
    fragments, _ = bpe.split_fragments(pa.array(["reading Iraqjournal"]), vocabulary)
    assert fragments.to_pylist() == [b"reading", b" Iraq", b"journal"]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary, library):
    expected = [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    two_step_df = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    for result_df in (bpe.encode_and_decode(odd_docs, vocabulary), two_step_df):
        assert result_df.columns == [*odd_docs.columns, "token_ids", "decoded"]
        assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
    assert bpe.encode_and_decode(no_docs, vocabulary).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark, chance, vocabulary, library):
    id_sequences = [
        chance.choices([*range(100, 260), 50256, 70000], k=8) for _ in range(200)
    ]
    cases = [
        (token_ids, library.decode(token_ids, skip_special_tokens=False))
        for token_ids in id_sequences
    ]
    cases += [(None, ""), ([], ""), ([None, -1, 64], "a")]
    assert_same_rows(
        bpe.decode(make_df(spark, cases, "token_ids array<int>"), vocabulary), cases
    )


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(path.with_name("word_bpe_49k.json"))
