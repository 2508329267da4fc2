import re

from questlog.llm.benchmark_overlap import benchmark_overlap
from questlog.llm.staging import Scratch

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = "Alpha beta Gamma delta epsilon zeta eta theta iota kappa lambda mu nu"


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def overlap_by_comparing_everything(documents, benchmark):
    windows = [(item, w[s:s + 10]) for item, text in benchmark for w in [words(text)] if w
               for s in range(max(len(w) - 9, 1))]
    found = []
    for key, text in documents:
        w, hit, items = words(text), set(), set()
        for item, window in windows:
            for s in range(len(w) - len(window) + 1):
                if w[s:s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    items |= {str(item)} - {"None"}
        found.append((str(key), len(w), len(hit), sorted(items)))
    return sorted(found)


# Made-up texts: items that share words, short and repeated items, and documents that hold them whole, cut or overlapping.
BENCHMARK = [(1, LONG), (2, LONG.upper() + "!"), (10, "one two three"), (3, "École É x"), (4, None), (5, " .,"), (None, "nine lives"),
             (7, "solo"), (7, "a b c d e f g h i j"), (8, "a b c d e f g h i k")]
DOCUMENTS = [(1, LONG), (2, "so: " + LONG.replace(" ", ",\n") + " end"), (3, LONG[:40]), (4, "one two one two three two three"),
             (5, "école é x"), (6, "École É X"), (7, None), (8, ""), (9, "solo solo"), (9, "solo solo"), (None, "nine lives"),
             (11, "a b c d e f g h i j k"), (12, "x " * 3000 + LONG + " x" * 3000), (13, "a b c d e f g h i"), (14, "?!")]


def overlap(spark, documents, benchmark):
    docs = spark.createDataFrame([(*d, "kept out") for d in documents], "id long, text string, words string")
    items = spark.createDataFrame([(*b, 1) for b in benchmark], "item_id long, text string, shingle int")
    return benchmark_overlap(docs, items, Scratch(spark, "overlap-test"))


def test_equals_comparing_every_window_everywhere(spark):
    rows = overlap(spark, DOCUMENTS, BENCHMARK).collect()
    assert sorted((str(r.id), r.n_words, r.n_hit, r["items"]) for r in rows) == overlap_by_comparing_everything(DOCUMENTS, BENCHMARK)


def test_without_benchmark_or_documents(spark):
    assert {(r.n_hit, len(r["items"])) for r in overlap(spark, DOCUMENTS, []).collect()} == {(0, 0)}
    assert overlap(spark, [], BENCHMARK).count() == 0
