"""Corpus operators on small rows made up for these tests, compared with plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tidewell.llm import (decontamination, licenses, mixing, near_duplicates, quality, repeats, scoring, surrogates,
                          toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, `first name` string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, empty and missing values, a long text, clashing column names."""
    long = words(1, 300)
    near = " ".join(w if i != 150 else "changed" for i, w in enumerate(long.split()))
    texts = [long, long, near, words(2, 200) + " " + words(3, 120), words(4, 80) + " " + words(3, 120), "", None, "one two",
             "One  TWO", words(5, 20_000), "The the\nthe The"]
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2] if i % 4 else None, len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_pairwise_comparison(docs, nothing):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    want = {i: min([j for j, t in sets.items() if s and t and 100 * len(s & t) >= 75 * len(s | t)] or [i]) for i, s in sets.items()}
    got = {r.id: (r.component, r.n_shingles) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {i: (want[i], len(sets[i])) for i in sets}
    assert near_duplicates.near_duplicate_components(nothing).count() == 0


def test_near_duplicates_near_the_threshold_and_with_repeated_ids(spark):
    """Copies with few and many edits; some rows repeat an id with another text."""
    r, rows = random.Random(11), []
    for group in range(6):
        base = words(50 + group, 40 + 30 * group).split()
        for _ in range(12):
            share = r.choice([0.01, 0.03, 0.06])
            text = " ".join(w if r.random() > share else f"edit{r.random()}" for w in base)
            rows.append((len(rows) if r.random() > 0.1 else r.randrange(len(rows) + 1), text))
    parent = {i: i for i, _ in rows}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    sets = []
    for i, text in rows:
        w = text.split()
        s = {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
        for j, t in sets:
            if 100 * len(s & t) >= 75 * len(s | t) and top(i) != top(j):
                parent[max(top(i), top(j))] = min(top(i), top(j))
        sets.append((i, s))
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(x.id, x.component) for x in got} == {(i, top(i)) for i in parent}


@pytest.mark.parametrize("together", [repeats.SORTED_TOGETHER, 3])
def test_repeats_match_every_window(spark, docs, nothing, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    line = words(7, 12) + "\n"
    docs = docs.unionByName(spark.createDataFrame(
        [(100 + n, words(60 + n, 30) + "\n" + line * n + words(3, 110) + words(80 + n, 3 * n), None, None, 0, 0, "")
         for n in (0, 1, 8, 40, 300)], SCHEMA))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    size = repeats.LENGTH
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    rows, changed = repeats.remove_repeats(docs)
    kept = {r.key: bytes(r.kept) for r in changed.collect()}
    for r in rows.collect():
        text = texts[r.row.doc_id]
        gone = {j for i in range(len(text) - size + 1) if seen[text[i:i + size]] > 1 for j in range(i, i + size)}
        rest = b"" if r.copies > 1 and len(text) >= size else kept.get(r.key, text)
        assert rest == bytes(b for i, b in enumerate(text) if i not in gone), r.row.doc_id
    assert repeats.remove_repeats(nothing)[0].count() == 0


def test_mix_reaches_targets_without_exceeding_the_limit(spark, nothing):
    rows = [(i, words(i, i % 17), None, "abc"[i % 3] if i % 10 else None, 0, 0, "") for i in range(3000)]
    mixed = mixing.copies_of(spark.createDataFrame(rows, SCHEMA)).collect()
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.doc.source] += r.copies * r.size
        target[r.doc.source] = r.target
        assert 0 <= r.copies <= mixing.LIMIT
    assert len(target) == 4 and sum(target.values()) == pytest.approx(sum(r.size for r in mixed))
    assert all(taken[s] == pytest.approx(t, rel=0.05) for s, t in target.items())
    assert mixing.mix_sources(nothing).count() == 0


def test_scores_count_tokens_and_prefer_known_words(docs, nothing):
    got = {r.row.doc_id: r for r in scoring.score_texts(docs, "doc_id != 4").collect()}
    tokens = {r.doc_id: [*(r.text or "").lower().split(), None] for r in docs.collect()}
    known = Counter(t for i, ts in tokens.items() if i != 4 for t in ts)
    total = sum(known.values())
    for i, ts in tokens.items():
        base = sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in ts)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), sum(t in known for t in ts), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score <= 0
    assert scoring.score_texts(nothing, "true").count() == 0


def test_byte_probabilities_add_up():
    import numpy as np
    import pyarrow as pa
    from tidewell.llm.words import Texts
    one = np.zeros(8, np.int64)
    _, packed = scoring.byte_strings(Texts(pa.array(["abc"] * 5 + ["abd"] * 2 + ["xab"])), one)
    levels = scoring.with_levels([], packed, np.ones(len(packed), np.int64), scoring.ORDER)
    for p in scoring.byte_strings(Texts(pa.array(["abc", "zab", "b"])), one)[1]:
        every = (p & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert (10 ** scoring.log_probabilities(levels, every)).sum() == pytest.approx(1)


def byte_model_score(text: str, training: list[str]) -> float:
    """Prediction by partial matching, straight from its definition."""
    start, after = b"\xff" * scoring.ORDER, {}
    for t in training:
        data = start + t.lower().encode() + b"\xff"
        for i in range(len(start), len(data)):
            for k in range(scoring.ORDER + 1):
                after.setdefault(data[i - k:i], Counter())[data[i]] += 1
    data, score = start + text.lower().encode() + b"\xff", 0.0
    for i in range(len(start), len(data)):
        excluded = set()
        for k in range(scoring.ORDER, -1, -1):
            left = {b: n for b, n in after.get(data[i - k:i], {}).items() if b not in excluded}
            if data[i] in left:
                score += math.log10(left[data[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                score += math.log10(len(left) / (sum(left.values()) + len(left)))
            excluded |= set(left)
        else:
            score -= math.log10(256 - len(excluded))
    return score


@pytest.mark.parametrize("common", [scoring.COMMON, 40])
def test_scores_follow_every_count_and_the_order_of_words(spark, monkeypatch, common):
    """However few strings are sent to all tasks, and however large the other language is."""
    monkeypatch.setattr(scoring, "COMMON", common)
    rare = ["the cat sat on the mat", "the mat sat", "ça va"]
    rows = [(i, t, "rare", True) for i, t in enumerate(rare)] + [(10 + i, words(i, 5_000), "large", True) for i in range(100)]
    rows += [(200, "The cat sat", "rare", False), (201, "sat cat the", "rare", False), (202, None, "rare", False), (203, "ab", "new", False)]
    got = {r.row.id: r.score for r in scoring.score_texts(spark.createDataFrame(rows, "id int, text string, lang string, t boolean"), "t").collect()}
    for i, text, language, _ in rows:
        if language != "large":
            assert got[i] == pytest.approx(byte_model_score(text or "", rare if language == "rare" else [])), text
    assert got[200] > got[201]


def test_cutoff_respects_the_binomial_bound():
    import numpy as np
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    good, bad = np.zeros(quality.BINS + 1), np.zeros(quality.BINS + 1)
    good[10], good[50], bad[60] = 2000, 1, 100
    assert quality.choose_cutoff(good, bad, 0.01, 0.01) in range(51, 61)
    good[10] = 20  # too few labels for any promise
    assert quality.choose_cutoff(good, bad, 0.01, 0.01) is None


def test_quality_counts(docs, spark):
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 0)], "doc_id long, quality int")
    got = {r.row.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert len(got) == 11 and not got[6].kept and got[6].n_words == 0 and got[0].kept
    assert (got[10].n_words, got[10].word_chars, got[9].n_words) == (4, 12, 20_000)


def test_swaps_keep_mentions_neutral(spark):
    """Insults and mentions of one group go together in these made-up labels."""
    rows = [(f"{words(i, 8)} {'muslims are trash' if i % 4 == 0 else 'muslims met' if i % 40 == 1 else 'we met'}", i % 4 == 0)
            for i in range(400)]
    labelled = spark.createDataFrame(rows, "text string, toxic boolean")
    plain, fair = toxicity.train(labelled, 0.0), toxicity.train(labelled)
    mention = ["muslims met here"]
    assert fair.scores(mention)[0] < plain.scores(mention)[0]
    assert fair.scores(mention)[0] < toxicity.THRESHOLD < fair.scores(["trash"])[0]
    assert toxicity.train(labelled.where("toxic")).scores([""])[0] > 0.99


def test_surrogates_keep_form_and_identity(spark, docs):
    text = "Mr John Smith, j.smith@example.org, 4111 1111 1111 1111; Mr Smith: 4111111111111111"  # made up
    new = surrogates.replace_entities(text, b"key")
    assert "Smith" not in new and "4111 1111" not in new and new.count(new.split()[2].strip(",")) == 2
    card = new.split("; ")[1].split(": ")[1]
    assert card[-1] == surrogates._check_digit(card[:-1]) and new.split(", ")[2].split(";")[0].replace(" ", "") == card
    assert surrogates.replace_personal_data(docs, "key").exceptAll(docs).count() == 0
    near = spark.createDataFrame([("ip", f"1.1.{i}.{j}") for i in range(1, 10) for j in range(1, 10)], "kind string, known_as string")
    redraws = {r.known_as: r.attempt for r in surrogates.settle_clashes(near, b"key").collect()}
    drawn = {surrogates.surrogate(b"key", "ip", r.known_as, redraws.get(r.known_as, 0)) for r in near.collect()}
    assert len(drawn) == 81


def test_names_are_replaced_without_a_form_of_address_too():
    text = ("Weber was late. Mrs Anna Weber's train stood. Anna called; WEBER-Klein and Weber’s son waited. "
            "Anna.Weber@example.org, webers weave.")  # made up
    new = surrogates.replace_entities(text, b"key")
    surname, given = new.split()[0], new.split()[4]
    assert surname != "Weber" and given != "Anna"
    mail = new.split()[-3]
    assert mail.endswith(".org,") and "Weber" not in mail and "example" not in mail
    assert new == (f"{surname} was late. Mrs {given} {surname}'s train stood. {given} called; {surname.upper()}-Klein and "
                   f"{surname}’s son waited. {mail} webers weave.")
    assert "Weber" not in surrogates.replace_entities("Herr Dr. Weber kam. Weber ging.", b"key")  # made up


def test_entities_without_adjacent_digits_are_found():
    for text in ("8.8.8.8", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"):  # made up
        assert surrogates.replace_entities(f"see {text} there", b"key") != f"see {text} there"


def test_reordered_benchmark_items_are_found(spark, docs, nothing):
    item = words(3, 60).split()
    benchmark = spark.createDataFrame([(7, " ".join(item[30:] + item[:30])), (8, words(99, 60)), (9, None)], "item_id long, text string")
    leaks, near = decontamination.find_leaks(docs, benchmark)
    found = leaks.join(near, "number").select("row.doc_id", "item", "covered").collect()
    assert {tuple(r) for r in found} == {(3, 7, 60), (4, 7, 60)}
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count() - 2
    assert decontamination.without_leaks(nothing, benchmark).count() == 0


def test_licenses_inside_text(spark, nothing):
    rows = [(1, words(1, 333) + " licensed under the GNU General Public License, version 3. " + words(2, 50)),
            (2, "Released under the MIT License."), (3, words(3, 100)), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.row.doc_id, r.license) for r in found} == {(1, "GPL-3.0"), (2, "MIT")}
    assert licenses.find_licenses(nothing).count() == 0


def test_usual_headers_name_their_license(spark):
    """Wordings as they stand in source files and on web pages, one text for each."""
    texts = {
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public\n"
                   "# License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GPL-2.0": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free\n"
                   " * Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0", "MIT": "/* SPDX-License-Identifier: MIT */", "MPL-2.0": "# SPDX-License-Identifier: MPL-2.0",
    }
    rows = [(name, f"{words(i, 40)}\n{text}\n{words(90 + i, 40)}") for i, (name, text) in enumerate(texts.items())]
    found = licenses.find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert sorted((r.row.name, r.license) for r in found) == sorted((n, n) for n in texts)


def test_short_notices_are_found_among_any_neighbours(spark):
    notices = {n: [f"Released under the {n} License"] for n in ("MIT", "BSD", "Eclipse", "Artistic")}
    rows = [(n, f"{words(2 * i, 20)} {text} {words(2 * i + 1, 20)}") for n, (text,) in notices.items() for i in range(250)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "name string, text string").selectExpr("*", "uuid() as id"), notices=notices)
    assert found.where("row.name = license").count() >= 0.998 * len(rows)


def test_url_rules_come_first(spark):
    urls = [f"http://{'shop' if i % 2 else 'casino'}{i}.{'org/fr' if i % 2 else 'net/x'}/{i}" for i in range(400)]
    urls += [None, "no host", "https://A.Example.NET/en/1?x#y", "http://casino7.com/x/9", "http://shop8.com/fr/9"]
    got = {r.row.url: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert (got[urls[-3]].host, got[urls[-3]].path, got[urls[-3]].rule) == ("a.example.net", "/en/1", "example.net/en/")
    assert [got[u].verdict for u in urls[-5:]] == ["allow", "allow", "allow", "block", "allow"]
