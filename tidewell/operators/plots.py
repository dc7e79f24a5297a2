"""What plot summaries tell about films: their topics, and which genres a film belongs to."""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.search import text_terms
from tidewell.session import pinned

VOCABULARY = 1 << 16  # most frequent terms that a model may use
AT_ONCE = 4           # genres fitted side by side
CHANCE_OF = "chance of "


def plot_topics(summaries: DataFrame, topics: int = 10, words: int = 8, seed: int = 1) -> DataFrame:
    """(movie_id, topic, share, words): each film's mixture of topics, with the words that make up each.
    Terms in over half of the summaries or in fewer than three tell no topics apart and are left out."""
    terms = pinned(summaries.select("movie_id", text_terms(F.col("summary")).alias("terms")))
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=VOCABULARY, minDF=3, maxDF=0.5).fit(terms)
    counted = counter.transform(terms)
    model = LDA(k=topics, maxIter=20, seed=seed).fit(counted)
    names = F.array(*map(F.lit, counter.vocabulary))
    described = model.describeTopics(words).select("topic", F.transform("termIndices", lambda i: F.get(names, i)).alias("words"))
    shares = model.transform(counted).select("movie_id", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    return shares.join(F.broadcast(described), "topic").select("movie_id", "topic", "share", "words")  # one row per topic


def genre_model(films: DataFrame) -> PipelineModel:
    """A sparse logistic regression per genre over the words of summaries, all in one pipeline.

    ``films``: terms and genres (arrays). Only words that tell more than chance get a weight: the penalty is
    as strong as the largest correlation to be expected from so many words without any meaning.
    """
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=VOCABULARY, minDF=2, binary=True).fit(films)
    rows = pinned(counter.transform(films).select("features", "genres"))
    n = rows.count()
    chance = math.sqrt(2 * math.log(len(counter.vocabulary) + 1) / max(n, 1))

    def fit(genre: str, films_of: int) -> LogisticRegressionModel:
        share = films_of / n
        return LogisticRegression(labelCol="label", regParam=chance * math.sqrt(share * (1 - share)), elasticNetParam=1.0, maxIter=50,
                                  probabilityCol=f"{CHANCE_OF}{genre}", rawPredictionCol=f"raw {genre}", predictionCol=f"is {genre}"
                                  ).fit(rows.withColumn("label", F.array_contains("genres", genre).cast("double")))

    genres = rows.select(F.explode("genres").alias("genre")).groupBy("genre").count().orderBy("genre").collect()  # a few dozen
    with ThreadPool(AT_ONCE) as pool:
        return PipelineModel([counter, *pool.starmap(fit, [tuple(g) for g in genres])])


def genre_chances(model: PipelineModel, films: DataFrame) -> DataFrame:
    """(movie_id, genre, actual, probability) for every film and genre that ``model`` knows."""
    names = [s.getProbabilityCol().removeprefix(CHANCE_OF) for s in model.stages[1:]]
    chances = F.array(*[F.struct(F.lit(g).alias("genre"), vector_to_array(F.col(f"`{CHANCE_OF}{g}`"))[1].alias("probability")) for g in names])
    return (model.transform(films).select("movie_id", "genres", F.explode(chances).alias("chance"))
            .select("movie_id", "chance.genre", F.array_contains("genres", F.col("chance.genre")).alias("actual"), "chance.probability"))
