"""Film jobs against SQL, and the search, similarity and chain operators against brute force."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tidewell.operators import films as L
from tidewell.operators import plots as T
from tidewell.operators.graph import membership_chains
from tidewell.operators.search import build_index, search
from tidewell.operators.similarity import nearest_by_cosine
from tidewell.plans import films as P
from comparison import assert_same, data_dir, duck

CASES = [
    (P.plot_search, P.PLOT_SEARCH_SQL),
    (P.similar_movies, P.SIMILAR_MOVIES_SQL),
    (P.film_catalog, P.FILM_CATALOG_SQL),
    (P.cast_by_genre, P.CAST_BY_GENRE_SQL),
    (P.movie_profile, P.MOVIE_PROFILE_SQL),
    (P.character_mentions, P.CHARACTER_MENTIONS_SQL),
    (P.shared_character_names, P.SHARED_CHARACTER_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


def cosine(a: dict, b: dict) -> float:
    lengths = math.sqrt(sum(x * x for x in a.values())) * math.sqrt(sum(x * x for x in b.values()))
    return round(sum(x * b.get(t, 0) for t, x in a.items()) / lengths, 6) if lengths else 0.0


def test_search_finds_the_best_texts_of_every_phrase(spark):
    """Common and rare terms, phrases of up to six terms, some unknown, and many equal scores."""
    r = random.Random(4)
    vocabulary = [f"w{int(r.paretovariate(0.6)) % 60}" for _ in range(4000)]
    texts = {i: " ".join(r.choices(vocabulary, k=r.choice([1, 2, 5, 40]))) + " Every" for i in range(300)}
    phrases = sorted({" ".join(r.choices([*vocabulary, "unknown", "every"], k=r.randint(1, 6))) for _ in range(150)})
    counts = {i: Counter(re.findall(r"\w+", t.lower())) for i, t in texts.items()}
    df = Counter(t for c in counts.values() for t in c)
    idf = {t: math.log((len(texts) + 1) / (n + 1)) for t, n in df.items()}
    vectors = {i: {t: n * idf[t] for t, n in c.items()} for i, c in counts.items()}
    index = build_index(spark.createDataFrame(list(texts.items()), "id long, text string"), "id", "text")
    got = defaultdict(list)
    for row in search(index, spark.createDataFrame([(p,) for p in phrases], "phrase string"), 7).orderBy("position").collect():
        got[row.phrase].append((row.doc, row.score))
    for p in phrases:
        query = {t: n * idf[t] for t, n in Counter(p.split()).items() if t in idf}
        scores = sorted((-cosine(query, v), i) for i, v in vectors.items())
        assert got[p] == [(i, -s) for s, i in scores if s < 0][:7], p


@pytest.mark.parametrize("per_slice", [3, 1000])
def test_cutting_large_features_changes_nothing(spark, per_slice):
    r = random.Random(9)
    rows = [(i, f, r.choice([0.0, 0.5, 3.0])) for i in range(30) for f in range(40) if f == 0 or r.random() < 0.1]
    vectors = defaultdict(dict)
    for i, f, w in rows:
        vectors[i][f] = w
    vectors = {i: v for i, v in vectors.items() if any(v.values())}
    want = []
    for i, v in vectors.items():
        near = sorted((-cosine(v, o), j, len(v.keys() & o.keys())) for j, o in vectors.items() if j != i and v.keys() & o.keys())
        want += [(i, n, j, -s, shared) for n, (s, j, shared) in enumerate(near[:4], 1)]
    got = nearest_by_cosine(spark.createDataFrame(rows, "item long, feature long, weight double"), 4, per_slice)
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_costar_chains_are_shortest(spark, folder):
    base = data_dir(folder)
    degrees = dict(duck(base, P.COSTAR_DISTANCES_SQL).astype({"degrees": "Int64"}).itertuples(index=False, name=None))
    roles = duck(base, "SELECT actor_id, movie_id FROM character_metadata WHERE actor_id IS NOT NULL")
    films = roles.groupby("actor_id").movie_id.agg(set)
    rows = P.costar_degrees(spark, base).collect()
    assert len(rows) == len(degrees)
    start = [r.actor_id for r in rows if r.degrees == 0]
    for r in rows:
        if r.degrees is None:
            assert r.chain is None and pd.isna(degrees[r.actor_id])
            continue
        assert r.degrees == degrees[r.actor_id] and len(set(r.chain)) == len(r.chain) == r.degrees + 1
        assert [r.chain[0]] == start and r.chain[-1] == r.actor_id
        assert all(films[a] & films[b] for a, b in itertools.pairwise(r.chain))


def test_long_chains_have_no_limit(spark):
    links = spark.createDataFrame([(m, g) for g in range(25) for m in (g, g + 1)] + [(99, 99)], "member long, group long")
    got = {r.member: r.chain for r in membership_chains(links, spark.createDataFrame([(0,)], "member long")).collect()}
    assert got == {m: list(range(m + 1)) for m in range(26)}


def test_lists_of_names_are_read_strictly(spark):
    texts = {'{"b": "\\u00e9", "a": " X "}': [("a", " X "), ("b", "é")], "{}": [], '{"a": "x", "b"': None, '{"a": 1}': None,
             '{"a": null}': None, '["a"]': None, '"x"': None, "": None, '{"a": "x"} y': None, '{"a": {"b": "c"}}': None,
             '{"a": "x", "a": "y"}': None, ' {"a": "12"} ': [("a", "12")]}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.pairs and [tuple(p) for p in r.pairs] for r in rows.withColumn("pairs", L.id_names(rows.t)).collect()}
    assert got == texts


def test_unreadable_films_are_set_aside(spark):
    base = data_dir("sf0.01")
    kept = P.film_catalog(spark, base).count()
    aside = spark.table("film_catalog_quarantine")
    assert aside.count() > 0 and kept + aside.count() == spark.read.parquet(f"{base}/film_metadata.parquet").count()
    assert aside.where("movie_id is null").count() == 0


def log_loss(rows: pd.DataFrame, chance: pd.Series) -> float:
    return -np.log(np.where(rows.actual, chance, 1 - chance).clip(1e-12)).mean()


def test_genres_are_predicted_no_worse_than_by_their_shares(spark):
    base = data_dir("sf0.1")
    got = P.genre_prediction(spark, base).toPandas()
    assert not got.duplicated(["movie_id", "genre"]).any() and got.probability.between(0, 1).all()
    shares = got.groupby("genre").actual.mean()
    assert log_loss(got, got.probability) <= log_loss(got, got.genre.map(shares)) + 0.01


def test_a_telling_word_decides_its_genre(spark):
    r = random.Random(2)
    noise = [f"w{i}" for i in range(300)]
    rows = [(i, (["Noir"] if i % 9 == 0 else []) + (["Drama"] if r.random() < 0.4 else []) or ["Other"]) for i in range(1500)]
    films = spark.createDataFrame([(i, g, r.choices(noise, k=20) + ["shadow"] * ("Noir" in g)) for i, g in rows],
                                  "movie_id long, genres array<string>, terms array<string>")
    got = T.genre_chances(T.genre_model(films.where("movie_id < 1300")), films.where("movie_id >= 1300")).toPandas()
    noir = got[got.genre == "Noir"]
    assert ((noir.probability > 0.5) == noir.actual).mean() >= 0.95 and set(got.genre) == {"Noir", "Drama", "Other"}


def test_topics_separate_separate_words(spark):
    r = random.Random(6)
    words = {s: [f"{s}{i}" for i in range(15)] for s in ("sea", "war")}
    rows = [(i, " ".join(r.choices(words["sea" if i % 2 else "war"], k=30))) for i in range(200)]
    got = T.plot_topics(spark.createDataFrame(rows, "movie_id long, summary string"), topics=2).toPandas()
    assert np.allclose(got.groupby("movie_id").share.sum(), 1) and len(got) == 400
    main = got[got.share > 0.5]
    assert {(m % 2, w[:3]) for m, ws in zip(main.movie_id, main.words) for w in ws} == {(1, "sea"), (0, "war")}
