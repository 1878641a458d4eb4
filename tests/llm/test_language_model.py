import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import elias_fano, queries
from tallystar.llm.language_model import LanguageModel, SizeLimits, fit_language_model
from tallystar.llm.ngram_trie import (
    MISSING,
    PROBABILITIES,
    NgramTrie,
    encode_trie,
    quantize,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    is_in_fold,
    generate_long_row,
    generate_rows,
    split_words,
)


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = Counter(
            ngram[-size:]
            for text in texts
            for ngram in self.ngrams(text)
            for size in range(1, order + 1)
        )
        self.totals, self.distinct = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.distinct[ngram[:-1]] += 1
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            size: (count_of_counts[size, 1] + 1)
            / (count_of_counts[size, 1] + 2 * count_of_counts[size, 2] + 3)
            for size in range(2, order + 1)
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [None] * (self.order - 1) + split_words(text) + [""]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        count, context = self.counts[ngram], ngram[:-1]
        total = self.totals[context]
        if not context:
            return (count + 1) / (total + self.distinct[()] + 1)
        lower_order_prob = self.probability(ngram[1:])
        if not total:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        discounted_prob = (
            PROBABILITIES[quantize((count - discount) / total)] if count else 0
        )
        return (
            discounted_prob
            + PROBABILITIES[quantize(discount * self.distinct[context] / total)]
            * lower_order_prob
        )

    def describe(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_scores_match(scores_df, model: ReferenceModel, rows: list[tuple]) -> None:
    def sort_results(results) -> list[tuple]:
        normalized = (
            (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in results
        )
        return sorted(normalized, key=lambda row: np.round(row, 6).tolist())

    expected = sort_results((doc_id, *model.describe(text)) for doc_id, text, _ in rows)
    assert sort_results(scores_df.collect()) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**40), min_size=1), st.data())
def test_elias_fano_round_trips_values_and_finds_successors(values, data):
    values = np.sort(values)
    sequence = elias_fano.EliasFano(b"preamble" + elias_fano.encode(values), offset=8)
    random_targets = np.array(data.draw(st.lists(st.integers(0, 2**42))), np.int64)
    targets = np.concatenate([values, values + 1, random_targets])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


TRIGRAMS = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 2, 3, 70, 2**33])] * 3), min_size=1
)


@settings(deadline=None, database=None)
@given(TRIGRAMS, TRIGRAMS)
def test_trie_finds_exactly_the_stored_ngrams(stored, probes):
    stored = sorted(set(stored))
    contexts = sorted({ngram[:2] for ngram in stored})
    context_ids, node_ids = NgramTrie(encode_trie(np.array(stored).T)).find(
        np.array(probes + stored).T
    )
    for actual, entries, size in ((node_ids, stored, 3), (context_ids, contexts, 2)):
        expected = [
            entries.index(ngram[:size]) if ngram[:size] in entries else MISSING
            for ngram in probes + stored
        ]
        assert actual.tolist() == expected


def test_quantized_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text, _ in generate_rows(50)], order=3)
    words = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unseen"]
    for context in [(None, None), ("ne", "ne"), ("o", "ne"), ("unseen", "o")]:
        total = sum(model.probability((*context, word)) for word in words)
        assert total == pytest.approx(1, abs=0.03)


def test_scores_match_reference_model(spark, tmp_path):
    rows = [*generate_rows(100), *EDGE_CASE_ROWS, generate_long_row(30_000)]
    model = ReferenceModel(
        [text for doc_id, text, _ in rows if not is_in_fold(doc_id, 7)], order=3
    )
    scores_df = queries.language_model_scores(spark, write_corpus(tmp_path, rows))
    assert_scores_match(scores_df.drop("held_out", "train_tokens"), model, rows)
    assert collect_multiset(scores_df, "doc_id", "held_out", "train_tokens") == Counter(
        (doc_id, is_in_fold(doc_id, 7), model.totals[()]) for doc_id, _, _ in rows
    )


def test_saved_sharded_model_matches_reference_on_new_texts(spark, tmp_path):
    skewed_rows = [(700 + i, f"of the w{i} " * 3, "a") for i in range(300)]
    train_rows = generate_rows(60) + skewed_rows
    eval_rows = generate_rows(30, seed=1) + skewed_rows[:3] + EDGE_CASE_ROWS
    limits = SizeLimits(block_bytes=4000, shard_entries=600, fan_out=6)
    fit_language_model(
        make_documents_df(spark, train_rows), str(tmp_path), order=4, sizes=limits
    )
    assert (
        len(list(tmp_path.glob("*.trie"))) > 20
        and len(list(tmp_path.glob("*.words"))) > 3
    )
    model = LanguageModel(spark, str(tmp_path), SizeLimits(block_bytes=1000, fan_out=4))
    scores_df = model.score(model.encode(make_documents_df(spark, eval_rows)))
    assert_scores_match(
        scores_df.drop("trains"),
        ReferenceModel([row[1] for row in train_rows], 4),
        eval_rows,
    )


def test_ngram_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_data):
    scores_df = queries.language_model_scores(
        spark, str(sample_data / "sf0.01")
    ).filter("held_out")
    score, base_score = scores_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0


@pytest.mark.parametrize("size", [0, 2])
def test_empty_training_set_returns_zero_scores(spark, tmp_path, size):
    held_out_ids = [doc_id for doc_id in range(50) if is_in_fold(doc_id, 7)][:size]
    folder = write_corpus(
        tmp_path, [(doc_id, "two words", "a") for doc_id in held_out_ids]
    )
    assert collect_multiset(queries.language_model_scores(spark, folder)) == Counter(
        (doc_id, True, 3, 0, 0, 0.0, 0.0) for doc_id in held_out_ids
    )
