"""Target sampling, filter audit and secret scan on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
import re
import uuid
import zlib
from collections import Counter

import pytest

from tidewell.llm import filter_audit, secret_scan, target_sampling

SCHEMA = "doc_id long, text string, lang string, `first name` string, row string"


def words(r: random.Random, n: int) -> str:
    return " ".join(r.choice(["Tide", "tide", "sand", "gull", "mer", "über", "x1"]) + r.choice(["", "s", "7"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies in other languages, repeated ids, empty and missing values, symbols, capitals and a long text."""
    r = random.Random(5)
    texts = [words(r, r.choice([0, 3, 19, 20, 120, 300])) for _ in range(150)]
    texts += [texts[4], texts[4], texts[7].upper(), "A & B", "", None, None, "ÄÖ-Ü_é|\n\nx", words(r, 30_000)] + ["same text"] * 20
    rows = [(i, t, r.choice(["en", "de", "", None]), "x", "y") for i, t in enumerate(texts)]
    rows += [rows[154], rows[3], (3, "another text", "en", None, None), (None, "same text", "en", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def features(text: str | None, longest: int) -> list[int]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
    return [zlib.crc32(x.encode()) % 50 for x in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_follow_the_definition(docs, nothing, longest):
    target = docs.where("doc_id % 10 = 4")
    every = Counter(f for r in docs.collect() for f in features(r.text, longest))
    wanted = Counter(f for r in target.collect() for f in features(r.text, longest))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (every.total() + 50) / ((every[b] + 1) * (wanted.total() + 50))))
            for b in range(50)]
    got = target_sampling.score_documents(docs, target, longest=longest, buckets=50).collect()
    want = []
    for r in docs.collect():
        found = features(r.text, longest)
        want.append((r.doc_id, len(found), sum(gain[f] for f in found) // len(found) if found else 0))
    assert sorted(((r.id, r.n_features, r.weight) for r in got), key=repr) == sorted(want, key=repr)
    for r in got:
        share = (int(hashlib.sha256(f"2024:{r.id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        assert r.id is None or r.score == r.weight + math.floor(-1000 * math.log(-math.log(share)))
    assert target_sampling.resample(nothing, target).count() == 0
    assert target_sampling.resample(docs, nothing).count() > 0


@pytest.mark.parametrize("accuracy", [1, 20, 1000])
@pytest.mark.parametrize("percent", [0, 1, 37, 100])
def test_cutoff_is_exact_however_rough_the_sketch(spark, accuracy, percent):
    r = random.Random(percent)
    rows = [(r.choice([0, 5, 5, 5, r.randint(-9, 900)]), i) for i in range(400)]
    last = sorted(rows, key=lambda x: (-x[0], x[1]))[:4 * percent][-1:]
    wanted, found = target_sampling.cutoff(spark.createDataFrame(rows, "score long, id long"), percent, accuracy)
    assert (wanted, found) == (4 * percent, last[0] if last else None)


def test_drawn_documents_are_whole_and_ranked(docs):
    drawn = target_sampling.resample(docs, docs.where("text like '%über%'"), percent=50).orderBy("rank").collect()
    may = [r for r in docs.collect() if len(features(r.text, 1)) >= 20]
    assert [r.rank for r in drawn] == list(range(1, len(may) // 2 + 1))
    assert all(r.doc in may for r in drawn)


def test_audit_matches_running_every_order(spark, docs, nothing):
    rows = docs.collect()
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(0, 170, 2)], "id long, lost boolean")

    def fails(r) -> tuple[bool, ...]:
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((o.text or "") == text and o.doc_id is not None and (r.doc_id is None or o.doc_id < r.doc_id) for o in rows)
        return (len(found) < 100, 100 * len(set(found)) < 80 * len(found), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                bool(re.search("[#$%&*|]", text)), earlier)

    want, names = {}, list(filter_audit.FILTERS)
    judged = [(r.lang or "", fails(r), r.doc_id is not None and r.doc_id % 6 == 0 and r.doc_id < 170) for r in rows]
    for part in {p for p, *_ in judged}:
        mine, every, steps = [x for x in judged if x[0] == part], Counter(), []
        for order in itertools.permutations(range(5)):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if x[1][f]], [x for x in left if not x[1][f]]
                every[f] += len(gone)
                steps.append(("".join(names[i] for i in order), step, f, len(left), len(gone), sum(x[2] for x in gone)))
        for order, step, f, kept, gone, lost in steps:
            failing = [x for x in mine if x[1][f]]
            want[part, order, step] = (kept, gone, len(failing) - gone, sum(sum(x[1]) == 1 for x in failing), lost, every[f])
    masks = filter_audit.failure_masks(docs, filter_audit.FILTERS).join(labels, "id", "left")
    got = filter_audit.audit_orders(filter_audit.count_masks(masks, filter_audit.FILTERS, ["lost"]), names, ["lost"]).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    empty = filter_audit.count_masks(filter_audit.failure_masks(nothing, filter_audit.FILTERS), filter_audit.FILTERS)
    assert filter_audit.audit_orders(empty, names, []).count() == 0


def test_neighbour_swaps_visit_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for i in filter_audit.neighbour_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + sum(1 for _ in filter_audit.neighbour_swaps(n))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.VOCABULARY)


def test_secrets_are_found_at_their_places(spark, vocabulary, nothing):
    """All keys and passwords here are made up."""
    r = random.Random(8)
    key = base64.b64encode(r.randbytes(30)).decode()
    digest = hashlib.sha1(b"made up").hexdigest()
    texts = {
        1: ("é Password: 'abcd1234' und token=short", ["assign:2:21"]),
        2: (f"key {key} end", [f"random:4:{4 + len(key)}"]),
        3: ("AKIA" + "X" * 12 + " AKIAXX " + digest, ["access:0:16", f"hex:24:{24 + len(digest)}"]),
        4: (f"{digest.upper()} {uuid.UUID(int=r.getrandbits(128))} 2024-01-01-12-30-00-000 internationalization_of_strings", []),
        5: (f'api_key = "{key}"', [f"assign:0:{11 + len(key)}"]),
        6: (f"tokens = {key} ſecret: abcdefgh1", [f"random:9:{9 + len(key)}"]),
        7: (None, []), 8: ("", []), 9: ("token=secret:abcdefgh", []),
        10: ("ü " * 200_000 + "passwd=12345678", ["assign:400000:400015"]),
    }
    docs = spark.createDataFrame([(i, t, None, None, None) for i, (t, _) in texts.items()], SCHEMA)
    got = {r.row.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets] for r in secret_scan.secret_spans(docs, vocabulary).collect()}
    assert got == {i: want for i, (_, want) in texts.items()}
    assert secret_scan.secret_spans(nothing, vocabulary).count() == 0


def test_random_keys_stand_out_from_names(vocabulary):
    """Made-up keys against names put together from common words."""
    with open(vocabulary, "rb") as file:
        encoding = secret_scan._encoding(file.read())
    r = random.Random(3)
    common = ["user", "account", "update", "service", "config", "default", "handler", "manager", "request", "value", "Haus", "jardin"]
    names = [r.choice(["_", "-", "/", ""]).join(r.choice(common).title() for _ in range(4)) for _ in range(500)]
    keys = [base64.b64encode(r.randbytes(24)).decode() for _ in range(500)]
    assert sum(secret_scan.looks_random(k, encoding) for k in keys) >= 495
    assert sum(secret_scan.looks_random(n, encoding) for n in names if len(n) >= secret_scan.SHORTEST) == 0
