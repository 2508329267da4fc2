"""License notices against every wording tried at every place; all texts are made up for the tests."""

import random
import time

from questlog.llm import license_scan
from questlog.llm.license_scan import WORD, WORDINGS, Scanner


class EveryPlace(Scanner):
    """Takes a block of every wording's length at every word, without looking for pieces."""

    def blocks(self, words):
        return {(max(at - known.reach, 0), min(at + len(known.words) + known.reach, len(words)))
                for known in self.known for at in range(len(words))}


def test_equals_every_wording_tried_at_every_place():
    rng = random.Random(5)
    scanner, everywhere = Scanner(WORDINGS), EveryPlace(WORDINGS)
    texts = [text for texts in WORDINGS.values() for text in texts]
    found = 0
    for _ in range(25):
        words = []
        for text in rng.sample(texts, 2):
            notice = text.split()
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(notice))
                notice[at:at + rng.randrange(2)] = rng.choice([[], ["odd"], ["the"]])
            words += [f"w{rng.randrange(50)}" for _ in range(rng.randrange(12))] + notice
        text = " ".join(words)
        expected = everywhere.notices(text)
        assert scanner.notices(text) == expected
        found += len(expected)
    assert found > 20


def test_every_wording_is_found_as_itself():
    scanner = Scanner(WORDINGS)
    for license_id, texts in WORDINGS.items():
        for text in texts:
            notice, = scanner.notices(f"Some prose first.\n{text}\nAnd more prose.")
            assert (notice["license"], notice["line"], notice["lacking"], notice["added"]) == (license_id, 2, [], [])
            assert notice["reduction"] > 0.3


def test_long_runs_of_marks_take_linear_time():
    scanner, notice = Scanner(WORDINGS), "Released under the MIT License."
    for mark in ("-", ".", "a-", "- "):
        begin = time.perf_counter()
        found = scanner.notices(f"{notice} {mark * 1_000_000}\n{notice}")
        assert [(n["license"], n["line"]) for n in found] == [("MIT", 1), ("MIT", 2)]
        assert time.perf_counter() - begin < 5
    assert WORD.findall("v-2.0 --x .5 c++ and/or") == ["v-2.0", "x", "5", "c", "and", "or"]


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "Released under the MIT License.")] * 2 + [(None, None)], "doc_id long, text string")
    assert license_scan.scan_licenses(rows.where("false")).count() == 0
    assert sorted(map(str, (r.licenses for r in license_scan.scan_licenses(rows).collect()))) == ["['MIT']", "['MIT']", "[]"]
