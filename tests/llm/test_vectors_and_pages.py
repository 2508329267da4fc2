"""Vector links and web archives against direct computations over small made-up rows."""

import hashlib

import numpy as np

from questlog.llm import embedding_links, warc
from questlog.llm.staging import Scratch


def test_vector_links_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + draw.normal(size=16) * 0.15 * (i % 3)).tolist()) for i in range(400)]
    rows += [(400, rows[0][1]), (401, None), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, []), (405, [None] * 16)]
    found = {r.vec_id: r for r in embedding_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    x = np.array([v for _, v in rows[:401]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    root = np.arange(401)
    while (low := np.where(links, root, 999).min(1)).tolist() != root.tolist():
        root = low
    assert [found[i].n_links for i in range(401)] == (links.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(401)] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(401, 406)) and len(found) == 406


def test_vectors_link_within_their_length(spark):
    draw = np.random.default_rng(4)
    rows = []
    for width in (1, 7, 8):
        centres = draw.normal(size=(5, width))
        rows += [(centres[i % 5] * (1 + i)).tolist() for i in range(40)]
    rows += [draw.normal(size=9).tolist(), [0.0] * 8]
    found = {r.vec_id: r.n_links for r in embedding_links.link_vectors(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    cosine = [[len(a) == len(b) and any(b) and any(a) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
               for b in rows] for a in rows]
    assert [found[i] for i in range(len(rows))] == [max(sum(line) - 1, 0) for line in cosine]


def test_pairs_beside_a_large_group_keep_their_links(spark):
    # made-up vectors: half of them near copies of one, the others in pairs that are only just linked
    draw = np.random.default_rng(6)
    unit = embedding_links.unit
    group = unit(draw.normal(size=16) + draw.normal(size=(1500, 16)) * 0.02)
    first = unit(draw.normal(size=(750, 16)))
    aside = draw.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(1, keepdims=True) * first)
    x = np.concatenate([group, first, 0.955 * first + np.sqrt(1 - 0.955 ** 2) * aside])
    found = {r.vec_id: r.n_links for r in embedding_links.link_vectors(
        spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()}
    expected = (x @ x.T >= 0.95).sum(1) - 1
    assert np.mean([found[i] == expected[i] for i in range(1500, 3000)]) > 0.995
    assert all(found[i] == found[i + 750] for i in range(1500, 2250) if expected[i] == expected[i + 750] == 1)


def test_archived_pages_come_back(spark):
    pages = [(i, f"http://example.com/ä {i}", "<p>" + "same text " * 20 if i % 3 == 0 else f"<p>{i}é" * (i % 50)) for i in range(90)]
    pages += [(90, None, None), (91, "http://example.com/\r\nx", "")]
    found = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == 92
    for page_id, _, html in pages:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        again = page_id % 3 == 0 and 0 < page_id < 90
        assert (r.record_type, r.refers_to) == (("revisit", 0) if again else ("response", None))
        assert r.payload == (None if again else data)


def test_small_splits_own_every_record_once(spark):
    # a payload that holds gzip's magic bytes and a whole record, made up to mislead the reader
    trap = (warc.MAGIC * 50).decode("latin-1")
    pages = [(i, None, trap + "x" * i * 37, f"{i:064x}", None) for i in range(60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string, refers_to long")
    scratch = Scratch(spark, "warc-test")
    files = scratch.stage(warc.write_archives(table, scratch.path("a")), "files")
    for split in (100, 1000, 1 << 20):
        assert sorted(r.page_id for r in warc.read_archives(files, scratch.path("a"), split).collect()) == list(range(60))
