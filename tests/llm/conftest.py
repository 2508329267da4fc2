import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from questlog.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="questlog-test-ckpt-"))
    yield s


# Made-up texts: copies, near copies, a shared passage, and rows that are null, empty, blank, short or odd.
WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(f"p{i}" for i in range(30))
TEXTS = [
    " ".join(WORDS[:120]), " ".join(WORDS[:120]), " ".join(WORDS[:118] + ["x", "y"]), " ".join(WORDS[200:260]) + " " + PASSAGE,
    PASSAGE + "\n" + " ".join(WORDS[300:340]), None, "", " \t\n", "one two", "One TWO", "é\x0bü é", "a " * 300,
    "long" * 5000 + " tail", " ".join(WORDS), "one two",
]


@pytest.fixture(scope="session")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "taken") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")
