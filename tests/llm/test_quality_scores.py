"""Passage features and scores depend on a text alone."""

import numpy as np
import pyarrow as pa

from questlog.llm.quality_classifier import passage_features


def test_features_do_not_depend_on_the_text_before(documents):
    texts = [r.text for r in documents.select("text").collect()] + ["A. b", "(x) 12!", "ends with digits 77"] * 3
    features, first = passage_features(pa.array(texts))
    order = np.random.default_rng(1).permutation(len(texts))
    mixed, mixed_first = passage_features(pa.array([texts[i] for i in order]))
    for place, i in enumerate(order):
        assert np.array_equal(features[first[i]:first[i + 1]], mixed[mixed_first[place]:mixed_first[place + 1]])
