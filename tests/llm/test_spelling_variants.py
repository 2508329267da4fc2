import random
from collections import Counter

from questlog.llm.spelling_variants import spelling_variants
from questlog.llm.staging import Scratch


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


def variants_of_all_pairs(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    top = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in top.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def random_misspellings():
    """Made-up words of few letters, some with one or two random edits, from very common to rare."""
    rng, words = random.Random(5), []
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(6, 12)))
        words += [word] * rng.choice([1, 2, 40, 500])
        for _ in range(6):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "é", word[at] + "b"]) + word[at + rng.randint(0, 1):]
            words += [word] * rng.choice([1, 2, 3, 30])
    return words + ["chained"] * 2 + ["chainedd"] * 25 + ["chaineddd"] * 300


def test_equals_comparing_all_pairs(spark):
    words = random_misspellings() + [None, "", "short"] + ["a" * 3000, "a" * 3001] * 2
    rows = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), Scratch(spark, "spelling-test"))
    found = {tuple(r) for r in rows.select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == variants_of_all_pairs(words)
    assert any(form and root != form for _, form, root, *_ in found)


def test_without_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string"), Scratch(spark, "spelling-test")).count() == 0
