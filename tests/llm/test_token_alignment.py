import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from questlog.llm import token_alignment as alignment
from questlog.llm.staging import Scratch

# Made-up texts: several scripts, runs of spaces, special tokens as text, line breaks, and one that a tokenizer changes.
TEXTS = ["The quick brown fox, jumped over 1234 lazy dogs.", "  two  spaces   and\ttabs \n\n new lines \r\n", "naïve café ÉCOLE 東京 🙂🙂 é",
         "<|endoftext|> <s> </s> <unk>", None, "", " ", "a" * 5000, "sentence▁piece", "x" * 3 + "\u0000y", "The quick brown fox"] * 2


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_by_single_steps(text, files):
    """Groups of (ids, ids), by adding the token that ends first until both sides end together."""
    a = tokenizers.Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
    lengths = [alignment.ByteLevelTokenizer(open(files[0], "rb").read()).lengths, alignment.PieceTokenizer(open(files[1], "rb").read()).lengths]
    if b.decode(ids[1]) != text or "▁" in text:
        return []
    groups, group, ends, at = [], ([], []), [0, 0], [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        side = int(ends[1] < ends[0])
        token = ids[side][at[side]]
        group[side].append(token)
        at[side] += 1
        ends[side] += lengths[side][token]
        if ends[0] == ends[1]:
            groups.append(group)
            group = ([], [])
    return groups


def test_equals_single_steps(spark, files):
    documents = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS)], "row long, text string, source string, n_a int")
    aligned = alignment.align_documents(documents, *files)
    scratch = Scratch(spark, "alignment-test")
    aligned = scratch.stage(aligned, "aligned")
    counted = {r.row: r for r in alignment.count_links(aligned, scratch.stage(alignment.pair_counts(aligned), "counts"), "row").collect()}
    expected = {i: groups_by_single_steps(t, files) if t else [] for i, t in enumerate(TEXTS)}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in expected.items()}
    documents_with = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (a, _), n in documents_with.items():
        most[a] = max(n, most.get(a, 0))
    for r in aligned.collect():
        groups, found = expected[r.row], links[r.row]
        assert r.source == "kept" and r.n_groups == len(groups) and r.n_links == found.total()
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert Counter(dict(zip(zip(r.a, r.b), r.times))) == found
        if groups:
            assert counted[r.row].count_sum == sum(n * documents_with[p] for p, n in found.items())
            assert counted[r.row].n_best == sum(n for p, n in found.items() if documents_with[p] == most[p[0]])
    assert expected[8] == [] and expected[0]


def test_texts_that_end_with_spaces(files):
    texts = ["ends with a space ", "two  ", "line\n ", " both ", "   ", "none"]      # made up
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    tokenizer = alignment.PieceTokenizer(open(files[1], "rb").read())
    assert [ids.tolist() for ids in tokenizer.encode_all(texts)] == model.encode(texts)


def test_stretches_of_any_length():
    rng = np.random.default_rng(2)
    for size in (1, 2, 15, 16, 17, 300, 5000):
        ends = np.cumsum(rng.integers(1, 5, size))
        kept = [np.append(ends[:-1][rng.random(size - 1) < share], ends[-1]) for share in (0.95, 0.9)]
        stops = alignment.group_stops(*kept)
        both = np.intersect1d(*kept)
        assert np.array_equal(kept[0][stops[0] - 1], both) and np.array_equal(kept[1][stops[1] - 1], both)


def test_wide_groups_count_repeated_ids():
    a, b = np.array([1, 1, 2] * 40), np.array([5, 6] * 40)
    pairs, times = alignment.group_links(a, b, np.array([120]), np.array([80]))
    assert dict(zip(pairs.tolist(), times.tolist())) == {
        x << alignment.ID_BITS | y: n * 40 for x, n in ((1, 80), (2, 40)) for y in (5, 6)}


def test_without_documents(spark, files):
    empty = alignment.align_documents(spark.createDataFrame([], "row long, text string"), *files)
    assert empty.count() == 0 and alignment.pair_counts(empty).count() == 0
