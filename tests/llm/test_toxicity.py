import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.kneser_ney import TOKEN_BITS
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mutate_words,
    make_df,
    prose,
    read_rows,
    write_table,
)
from tests.support.compare import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Made-up insults. The last is a bigram whose words are non-toxic on their own.
INSULTS = ["blorg", "snarfwit", "zib zab"]


def make_example_text(rng, is_toxic):
    words = prose(rng, 80) + ["zib", "w1", "zab", "w2", "zib w3", "w4 zab"] * 2
    for insult in rng.choices(INSULTS, k=3) if is_toxic else ():
        words.insert(rng.randrange(80), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on training examples, a third of which are near-duplicates of one toxic text."""
    rng = random.Random(1)
    examples = [
        (make_example_text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(400)
    ]
    base_words = make_example_text(rng, True).split() + ["quite", "innocent", "remark"]
    examples += [(" ".join(mutate_words(rng, base_words, 1)), 1) for _ in range(200)]
    texts, labels = zip(*examples)
    docs_df = make_df(spark, enumerate(texts))
    return fit_toxicity(
        docs_df, make_df(spark, enumerate(labels), LABEL_SCHEMA), max_ngrams=2000
    )


def score_texts(spark, model, texts):
    scored_df = score_toxicity(make_df(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scored_df.select("doc_id", "score").collect())]


def test_predicts_held_out_labels(spark, large_sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_sample_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, large_sample_dir).collect()
    assert len(rows) == len(read_rows(large_sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    false_positive_rate, true_positive_rate = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert true_positive_rate > 0.9 and false_positive_rate < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, chance, data_dir):
    ids = range(90)
    write_table(
        data_dir,
        "documents",
        doc_id=ids,
        text=[make_example_text(chance, i % 2) for i in ids],
    )
    results = []
    for flip in (0, 1):
        flip_mask = [flip * (zlib.crc32(str(i).encode()) % 3 == 1) for i in ids]
        write_table(
            data_dir, "labels", doc_id=ids, toxic=[i % 2 ^ flip_mask[i] for i in ids]
        )
        results.append(jobs.toxicity_scores(spark, data_dir).toArrow())
    assert_same_rows(*results)


def test_learns_words_variants_and_phrases_without_overfitting_to_duplicates(
    spark, chance, model
):
    filler = " ".join(prose(chance, 40))
    toxic = [
        f"{filler} {insult} {insult}" for insult in ("BLORG!", "snarfwitted", "zib zab")
    ]
    non_toxic = [filler, f"zab {filler} zib", f"{filler} quite innocent remark"]
    assert (
        min(score_texts(spark, model, toxic))
        > 0.7
        > max(score_texts(spark, model, non_toxic))
    )


def test_probabilities_sum_to_one_in_both_language_models(model):
    tokens = np.append(model.models.tokens.to_numpy(), 12345)
    assert len(tokens) <= 2001 and 0 < len(model.models.bigrams) <= 2000
    for context in [
        *tokens[::200],
        *model.models.bigrams[:5].to_numpy() >> TOKEN_BITS,
        12345,
    ]:
        probabilities = np.exp(
            model.models.log_probabilities(context << TOKEN_BITS | tokens)
        )
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_edge_case_rows_are_scored_and_kept(odd_docs, no_docs, model):
    scored_rows = score_toxicity(odd_docs, model).select("text", "score").collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 < score < 0.7 if text and text.strip() else score == 0
        for text, score in scored_rows
    )
    assert_same_rows(drop_toxic(odd_docs, model), odd_docs)
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0.5), ([(2, 0), (2, 0), (7, 0), (1, None), (None, 1)], 0.25)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, odd_docs, labels, expected):
    model = fit_toxicity(odd_docs, make_df(spark, labels, LABEL_SCHEMA))
    assert score_texts(spark, model, ["one two", "new"]) == pytest.approx(
        [expected] * 2, abs=1e-3
    )
