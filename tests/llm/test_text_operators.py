"""Operators on texts against direct computations over small made-up rows."""

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from questlog.llm import (jaccard_join, language_id, license_scan, quality_classifier, quality_rules,
                          repeated_passages, sequence_packing, source_mix)

WORD = re.compile("[^\x20\x09-\x0D]+")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def components(texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_copies_equal_a_comparison_of_all_pairs(spark, documents):
    draw = np.random.default_rng(1)
    texts = {r.doc_id: r.text for r in documents.collect()}
    for base in range(12):
        words = [f"b{base}-{i}" for i in range(int(draw.integers(5, 160)))]
        for copy in range(8):
            changed = list(words)
            for at in draw.integers(0, len(words), int(draw.integers(0, 5))):
                changed[at] = f"c{copy}"
            texts[100 + base * 10 + copy] = " ".join(changed)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(jaccard_join.jaccard_components(table))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == components(texts)
    assert jaccard_join.jaccard_components(table.limit(0)).count() == 0


def test_largest_sets_of_a_band_keep_signatures_for_larger_partners():
    # 127 shingles inside 158 differ in 31, so one more signature is needed
    values = np.sort(np.random.default_rng(3).integers(0, 1 << jaccard_join.HASH_BITS, 127).astype(np.uint64))
    assert len(jaccard_join.signatures(values, np.array([0, 127]))[0]) >= 32


def test_repeated_passages_equal_a_walk_over_all_windows(spark, documents):
    seen, expected = {}, {}
    for row in sorted(documents.collect()):
        words = WORD.findall(row.text or "")
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, w in enumerate(windows) if seen.get(w, row.doc_id) < row.doc_id for k in range(13)}
        for w in windows:
            seen.setdefault(w, row.doc_id)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[row.doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = by_id(repeated_passages.remove_repeats(documents, single_spaces=True))
    assert {i: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for i, r in found.items()} == expected
    assert sum(n for _, n, _ in expected.values()) > 100
    spaced = by_id(repeated_passages.remove_repeats(documents))
    assert spaced[5].text is None and spaced[7].text == " \t\n" and spaced[4].text.split() == [f"w{i}" for i in range(300, 340)]
    assert repeated_passages.remove_repeats(documents.limit(0)).count() == 0


def test_quality_measures_equal_a_direct_count(spark, documents):
    found = by_id(quality_rules.judge_documents(documents))
    for row in documents.collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
        got = found[row.doc_id]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert got.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (got.base_failed and got.kept)
    assert quality_rules.judge_documents(documents.limit(0)).count() == 0


def test_thresholds_follow_the_source(spark):
    # made-up sources: in one, every text is full of symbols; in the other, one text is
    rows = [(i, " ".join(f"w{i}-{k}" + ("#" if i < 300 or i == 300 else "") for k in range(60)), "en", "code" if i < 300 else "prose")
            for i in range(600)]
    found = by_id(quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [i for i, r in found.items() if not r.kept] == [300]


def test_small_sources_have_thresholds_of_their_own(spark):
    # made-up sources: a small one full of symbols beside a large one of prose, and a single odd text
    sources = ["prose"] * 1000 + ["code"] * 40 + ["other"]
    rows = [(i, " ".join(f"w{1000 + i}-{k}" + ("#" if i >= 1000 else "") for k in range(60)), "en", s) for i, s in enumerate(sources)]
    found = by_id(quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [i for i, r in found.items() if not r.kept] == [1040]


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 90), None if i % 4 == 3 else f"s{i % 4}") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(table)
    first = sorted(mixed.collect())
    assert first == sorted(source_mix.mix_sources(table.repartition(7)).collect()) and len(first) == 4000
    assert all(0 <= r.taken <= 2 * r.size for r in first)
    for r in mixed.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.03 * r.target and r.target <= 2 * r.source_size
    assert abs(sum({r.source_size: r.target for r in first}.values()) - 1.5 * sum(r.size for r in first)) < 1
    assert source_mix.mix_sources(table.limit(0)).count() == 0


def test_mix_of_odd_rows(documents):
    assert {i: r.size for i, r in by_id(source_mix.mix_sources(documents)).items()} == {
        r.doc_id: len(WORD.findall(r.text or "")) for r in documents.collect()}


def test_packed_pieces_cover_documents_without_overlap(documents):
    found = sequence_packing.pack_sequences(documents, lengths=(64, 128)).collect()
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in documents.collect()}
    pieces = Counter()
    places = {}
    for r in found:
        pieces[r.doc_id] += r.length
        if r.length:
            places.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.offset + r.length))
    assert pieces == Counter(sizes) and set(pieces) == set(sizes)
    for (_, length), spans in places.items():
        spans.sort()
        assert spans[-1][1] <= length and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert length == 64 or spans[-1][1] > 64


def test_quality_model_learns_from_passages(spark, documents):
    # made-up articles; bad ones hold a menu somewhere
    def text(i, bad):
        prose = " ".join(f"word{(i * 7 + k) % 50}" for k in range(120)) + "."
        return f"{prose} {'HOME | SHOP | ' * 25} {prose}" if bad else f"{prose} {prose}"

    rows = [(i, text(i, i % 3 == 0), i % 3 and 1) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality_model(table, table.where("doc_id < 300"))
    scores = by_id(quality_classifier.score_quality(table.where("doc_id >= 300"), model))
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scores.values()]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(documents, model).collect())
    assert quality_classifier.fit_quality_model(table, table.limit(0)) is None


def test_languages(spark, documents):
    # made-up languages that differ in their letters
    rows = [(i, " ".join(("abe" if i % 2 else "xyo")[k % 3] * (1 + (i + k) % 4) for k in range(40)), "aa" if i % 2 else "xx")
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(table.where("doc_id < 200"))
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in language_id.identify_language(table, model).collect())
    odd = by_id(language_id.identify_language(documents, model))
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {5, 6, 7}
    assert language_id.fit_language_model(table.limit(0)) is None


def test_license_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.",
             "Licensed under the Apache License, Version 3.0.", "A driving license is required for this job.", None, "",
             "This work is licensed under the GNU Public License, version 3."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(table))
    assert [found[i].licenses for i in range(7)] == [["MIT"], ["Apache-2.0"], [], [], [], [], ["GPL-3.0"]]
    assert found[6].notices[0].lacking == ["general"] and found[0].notices[0].line == 2


def test_license_notices_inside_paragraphs_and_over_several_lines(spark):
    # made-up source headers and paragraphs
    bsd = ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided "
           "that the\n# following conditions are met:\n")
    prose = " ".join(f"word{i}" for i in range(200))
    texts = ["Title\n" + bsd, f"{prose} Released under the MIT License. {prose}",
             "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
             f"{prose}\n{prose} This work is licensed under the\nGNU Public License, version 3. {prose}",
             "Redistribution and use in source and binary forms is a topic of this text."]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].licenses for i in range(5)] == [["BSD-3-Clause"], ["MIT"], ["MIT", "Apache-2.0"], ["GPL-3.0"], []]
    assert [(n.line, n.lacking, n.added) for i in (0, 3) for n in found[i].notices] == [(2, [], []), (2, ["general"], [])]


def test_license_wordings_of_the_caller(spark):
    # made-up wordings: one without any usual license word, and many that are nearly alike
    family = {f"Open-{i}": [f"Shared under the terms of the open data agreement, edition {i}."] for i in range(1, 8)}
    wordings = family | {"Public-Domain": ["The author dedicates this work to the public domain."]}
    texts = ["The author dedicates this work to the public domain."] + [texts[0] for texts in family.values()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(table, wordings))
    assert [found[i].licenses for i in range(8)] == [["Public-Domain"]] + [[name] for name in family]
