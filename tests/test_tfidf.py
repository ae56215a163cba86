"""Tests for term counts and TF-IDF weights against plain Python. All texts are synthetic."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starsift.functions.terms import ngram_terms
from starsift.operators.tfidf import TfidfVocabulary, count_terms
from tests.support import get_physical_plan, settings
from tests.test_word_batches import random_text_reviews


def test_term_counts_and_weights_are_computed_without_explode(spark):
    reviews = random_text_reviews(spark)
    terms_by_review = dict(
        reviews.select("review_id", ngram_terms(F.col("review_text"))).collect()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert "Generate" not in get_physical_plan(count_terms(reviews))
        counts = {row.term: row[2:] for row in count_terms(reviews).collect()}
        vocabulary = TfidfVocabulary.fit(reviews, max_features=60)
        vectors = vocabulary.with_vectors(reviews, "review_id").collect()

    term_freq = Counter(term for terms in terms_by_review.values() for term in terms)
    doc_freq = Counter(
        term for terms in terms_by_review.values() for term in set(terms)
    )
    assert counts == {term: (term_freq[term], doc_freq[term]) for term in term_freq}
    features = vocabulary.terms.orderBy("term_index").collect()
    for row in vectors:
        weights = np.array(
            [terms_by_review[row.review_id].count(f.term) * f.idf for f in features]
        )
        expected = weights / (np.linalg.norm(weights) or 1)
        np.testing.assert_allclose(row.features.toArray(), expected)
