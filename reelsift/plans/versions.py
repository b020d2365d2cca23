"""Making and choosing model versions: settings by cross-validation, other features, own cleaners, promotion."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions import text as tx
from reelsift.operators import features as fx
from reelsift.operators import labels, models, solver, vectors
from reelsift.operators.cleaners import CUSTOM, Cleaner
from reelsift.plans import training
from reelsift.plans.common import Inputs, current_rows
from reelsift.session import new_run_dir
from reelsift.sources import model_store

FOLDS = 5
STRENGTHS = (0.1, 1.0, 10.0)
# Accuracies, not weights, come out of cross-validation, so its fits stop at this share of their first gradient.
TOLERANCE = 1e-4


def _fold_weights(totals: DataFrame, documents: dict[int, int], k: int) -> tuple[np.ndarray, list[solver.Fold]]:
    """The terms of every fold's vocabulary together, and each fold's idf in their order, from the ``term_totals`` by fold.

    A fold's vocabulary and idf come from the documents outside it: its own counts are
    taken off the total. At most k terms a fold come to the driver, as the weights fitted on them do.
    """
    of_fold = lambda f, column: F.sum(F.when(F.col("fold") == f, F.col(column)).otherwise(0))
    own = [e for f in documents for e in (of_fold(f, "total_count").alias(f"count_{f}"), of_fold(f, "df").alias(f"df_{f}"))]
    stats = totals.groupBy("term").agg(F.sum("total_count").alias("count"), F.sum("df").alias("df"), *own).cache()

    def vocabulary(f: int) -> DataFrame:
        outside = sum(n for g, n in documents.items() if g != f)
        rest = stats.select("term", (F.col("count") - F.col(f"count_{f}")).alias("count"), (F.col("df") - F.col(f"df_{f}")).alias("df"))
        kept = rest.where("df > 0").orderBy(F.desc("count"), "term").limit(k)
        return kept.select(F.lit(f).alias("fold"), "term", fx.smoothed_idf(F.col("df"), outside).alias("idf"))

    kept = reduce(DataFrame.unionByName, map(vocabulary, documents)).toPandas()
    stats.unpersist()
    terms, idx = np.unique(kept["term"].to_numpy(str), return_inverse=True) if len(kept) else (np.zeros(0, str), np.zeros(0, int))
    folds = []
    for f in documents:
        weights, inside = np.zeros(len(terms)), (kept["fold"] == f).to_numpy()
        weights[idx[inside]] = kept["idf"].to_numpy()[inside]
        folds.append(solver.Fold(f, weights))
    return terms, folds


def cross_validated(docs: DataFrame, strengths: tuple[float, ...] = STRENGTHS, k: int = training.PRODUCTION_FEATURES,
                    id_col: str = "review_id", text_col: str = "review", label_col: str = "sentiment") -> tuple[int, list[int]]:
    """The number of documents, and for each C how many the production SVM gets right when their fold is left out of fitting."""
    fold = F.pmod(F.col(id_col), F.lit(FOLDS)).cast("int").alias("fold")
    docs = docs.select(F.col(text_col).alias("_text"), label_col, fold).cache()
    documents = {r["fold"]: r["count"] for r in docs.groupBy("fold").count().collect()}
    terms, folds = _fold_weights(vectors.term_totals(docs.select(F.col("_text").alias("terms"), "fold"), "fold"), documents, k)
    # Each fold puts in its own idf and length.
    weighting = vectors.Weighting(pa.array(terms.tolist(), pa.string()), np.ones(len(terms)), sublinear=True)
    rows = vectors.with_vectors(docs.select(label_col, "fold", F.col("_text").alias("terms")), weighting).select(
        F.when(F.col(label_col) == 1, 1.0).otherwise(-1.0).alias("y"), "fold", F.col("vector.idx").alias("idx"), F.col("vector.value").alias("val"))
    right = solver.cross_validate(rows, folds, *models.OBJECTIVES[models.LINEAR_SVC], strengths, tol=TOLERANCE)
    docs.unpersist()
    return sum(documents.values()), right


def tune_regularization(spark: SparkSession, data_dir: str, strengths: tuple[float, ...] = STRENGTHS, work_dir: str | None = None) -> DataFrame:
    """Choose the production SVM's C by cross-validation, refit with it on all reviews and save that version.

    Accuracy ties go to the smallest C, the strongest penalty.
    """
    inp = Inputs(spark, data_dir)
    docs = training.write_table(training.prepared_docs(inp), f"{work_dir or new_run_dir(spark, 'tune')}/prepared")
    strengths = tuple(sorted(strengths))
    n, right = cross_validated(docs, strengths)
    best = strengths[right.index(max(right))]
    features = models.build_features(docs, "review_id", "review", "sentiment", models.TFIDF, True, training.PRODUCTION_FEATURES)
    store = training.store_for(inp, f"{work_dir or new_run_dir(spark, 'tune')}/models")
    store.save(models.fit_linear_svc(features, "review_id", c=best), store.next_version())
    features.release()
    rows = [(c, n, r / n, c == best) for c, r in zip(strengths, right)]
    return spark.createDataFrame(rows, "c double, rows long, accuracy double, chosen boolean")


def _score_by_name(inp: Inputs, store: model_store.ModelStore, name: str) -> DataFrame:
    """Current incoming reviews under a saved version, with only its name to go by."""
    current = current_rows(inp.incoming).select("review_id", "review")
    scored = training.score_documents(current, store.load(name), inp.production_stop, inp.lexicon)
    return scored.withColumn("predictions", labels.decode(F.col("prediction")))


def hashed_model(spark: SparkSession, data_dir: str, buckets: int = fx.HASH_BUCKETS, work_dir: str | None = None) -> DataFrame:
    """Train logistic regression on hashed features, save it, and score the incoming reviews, none of whose words are unknown."""
    inp = Inputs(spark, data_dir)
    features = models.build_features(training.prepared_docs(inp), "review_id", "review", "sentiment", models.HASHING, max_features=buckets)
    store = model_store.ModelStore(spark, f"{work_dir or new_run_dir(spark, 'hashed')}/models")
    saved = store.save(models.fit_logistic_regression(features, "review_id"), store.next_version())
    features.release()
    return _score_by_name(inp, store, saved.spec.model_name).select("review_id", "score", "predictions")


def custom_cleaner_model(spark: SparkSession, data_dir: str, cleaner: Cleaner | None = None, work_dir: str | None = None) -> DataFrame:
    """Train with a cleaner of the caller's own, save both, and score later by the version's name alone.

    Without a cleaner, the simple one of the vectorizer comparison stands in for the caller's.
    """
    inp = Inputs(spark, data_dir)
    if cleaner is None:
        stop = inp.notebook_stop
        cleaner = Cleaner(lambda text: tx.clean_simple(text, stop))
    docs = training.prepare(inp.reviews, inp.production_stop, sample_size=None, cleaner=cleaner).docs
    features = models.build_features(docs, "review_id", "review", "sentiment", models.COUNT, max_features=training.NOTEBOOK_FEATURES)
    model = models.fit_naive_bayes(features, "review_id", CUSTOM)
    model.cleaner = cleaner
    store = model_store.ModelStore(spark, f"{work_dir or new_run_dir(spark, 'custom')}/models")
    saved = store.save(model, store.next_version())
    features.release()
    return _score_by_name(inp, store, saved.spec.model_name).select("review_id", "margin", "predictions")


def promote_if_better(candidate: models.LinearModel, test: DataFrame, store: model_store.ModelStore, stop, lexicon=None) -> tuple:
    """(current version, test rows, its accuracy, the candidate's, promoted) after saving the candidate if it is better.

    ``test`` has review_id, review and label. A tie keeps the current version; without a usable
    one the candidate is promoted. Without test rows both accuracies are 0.
    """
    test = test.cache()
    n = test.count()

    def accuracy(model: models.LinearModel) -> float:
        right = training.score_documents(test, model, stop, lexicon).where(F.col("prediction") == F.col("label")).count()
        return right / n if n else 0.0

    current = store.newest()
    ours, theirs = accuracy(candidate), None if current is None else accuracy(store.load(current))
    test.unpersist()
    promoted = theirs is None or ours > theirs
    if promoted:
        store.promote(candidate, over=current)
    return current, n, theirs, ours, promoted


def retrain_and_promote(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Retrain the production model, and switch to it only if it beats the current version on the labelled incoming reviews."""
    inp = Inputs(spark, data_dir)
    features = models.build_features(training.prepared_docs(inp), "review_id", "review", "sentiment", models.TFIDF, True, training.PRODUCTION_FEATURES)
    candidate = models.fit_linear_svc(features, "review_id")
    store = training.store_for(inp, f"{work_dir or new_run_dir(spark, 'promote')}/models")
    row = promote_if_better(candidate, training.labelled_current(inp), store, inp.production_stop, inp.lexicon)
    features.release()
    return spark.createDataFrame([row], "current_model string, n long, current_accuracy double, candidate_accuracy double, promoted boolean")
