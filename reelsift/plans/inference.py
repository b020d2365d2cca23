"""Scoring, evaluation and monitoring jobs over the incoming review feed.

The feed is reduced to its current rows (latest arrival per review_id) with
one map-side-combined aggregate keyed by review_id; every later per-review
step (term counts, norms, margins, the join back of featureless reviews)
reuses that partitioning. Spark picks the join with a model's terms from
their measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelsift.operators import features as fx
from reelsift.operators import labels, metrics, models, presets
from reelsift.plans import corpus as _c
from reelsift.plans.common import Inputs, current_rows
from reelsift.plans.training import cleaned_for, score_documents, store_for, write_table
from reelsift.session import new_run_dir
from reelsift.sources import model_store


def _store(inp: Inputs, work_dir: str | None = None) -> model_store.ModelStore:
    return store_for(inp, work_dir or f"{new_run_dir(inp.spark, 'models')}")


def latest_model(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """The named version if the catalog has it, else the newest parsable one."""
    name, at = _store(Inputs(spark, data_dir)).resolve(model_name)
    return spark.createDataFrame([(name, at)], "model_name string, version_at timestamp_ntz")


def _model(inp: Inputs, model_name: str | None, store: model_store.ModelStore | None = None) -> models.LinearModel:
    store = store or _store(inp)
    name, _ = store.resolve(model_name)
    return store.load(name)


def scored_current(inp: Inputs, model: models.LinearModel) -> DataFrame:
    """Current incoming rows with margin, score and prediction under the model."""
    cur = current_rows(inp.incoming)
    if "review" not in cur.columns:
        raise ValueError("incoming rows lack the review column")
    return score_documents(cur, model, inp.production_stop, inp.lexicon)


def decision_scores(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return scored_current(inp, _model(inp, model_name)).select("review_id", "margin", "score", "prediction")


def predictions_table(scored: DataFrame, model: models.LinearModel) -> DataFrame:
    return scored.select(
        "review_id", "review", labels.decode(F.col("prediction")).alias("predictions"), "score",
        F.lit(model.spec.model_name).alias("model_name"))


def batch_predict(spark: SparkSession, data_dir: str, model_name: str | None = None,
                  out_dir: str | None = None, store: model_store.ModelStore | None = None) -> DataFrame:
    """Label the current incoming reviews and write predictions_<version>."""
    inp = Inputs(spark, data_dir)
    model = _model(inp, model_name, store)
    out = out_dir or new_run_dir(spark, "predictions")
    table = predictions_table(scored_current(inp, model), model)
    return write_table(table, f"{out}/predictions_{model.spec.model_name}")


def transform_unseen(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Features of current incoming reviews under a saved vocabulary and idf."""
    inp = Inputs(spark, data_dir)
    model = _model(inp, model_name)
    cur = current_rows(inp.incoming).select("review_id", "review")
    cleaned = cleaned_for(model, cur, inp.production_stop, inp.lexicon)
    doc_terms = fx.document_terms(cleaned, "_clean", "review_id")
    return models.document_weights(doc_terms, model, "review_id").select("review_id", "term", "weight")


def labelled_scores(inp: Inputs, model: models.LinearModel) -> DataFrame:
    """Scored current rows with the label code of the same row; rows with a
    null label or a null prediction left out."""
    s = scored_current(inp, model).withColumn("actual", labels.encode(F.col("sentiment")))
    return s.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull()).withColumnRenamed(
        "prediction", "predicted")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    m = metrics.binary_metrics(labelled_scores(inp, _model(inp, None)))
    return m.select("n", "accuracy", "precision", "recall", "f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return metrics.confusion_matrix(labelled_scores(inp, _model(inp, None)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return metrics.classification_report(labelled_scores(inp, _model(inp, None)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return metrics.roc_curve(labelled_scores(inp, _model(inp, None)), "actual", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return metrics.roc_auc(labelled_scores(inp, _model(inp, None)), "actual", "score")


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    s = labelled_scores(inp, _model(inp, None))
    return s.where(F.col("actual") != F.col("predicted")).select(
        "review_id", "actual", "predicted", "margin", "score", "review")


def _share_by(scored: DataFrame, key) -> DataFrame:
    s = scored.where(F.col("prediction").isNotNull())
    return s.groupBy(key).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("prediction") == 1).alias("predicted_positive")
    ).withColumn("positive_share", F.col("predicted_positive") / F.col("reviews"))


def sentiment_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _share_by(scored_current(inp, _model(inp, None)), "movie_id")


def daily_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _share_by(scored_current(inp, _model(inp, None)), F.to_date("received_at").alias("day"))


REPORT_LINES = (("Test Accuracy: ", "accuracy"), ("Precision: ", "precision"), ("Recall: ", "recall"),
                ("F1 Score: ", "f1"))


def report_lines(rates: dict) -> list[tuple[int, str]]:
    """The four report lines; 100 x value, two decimals correctly rounded."""
    return [(i + 1, f"{label}{100 * float(rates[key]):.2f}%") for i, (label, key) in enumerate(REPORT_LINES)]


def write_report(spark: SparkSession, lines: list[tuple[int, str]], path: str) -> None:
    spark.createDataFrame(lines, "line_no int, line string").orderBy("line_no").select("line").coalesce(1) \
        .write.mode("overwrite").text(path)


def metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four-line metrics report of the latest model, written as text."""
    inp = Inputs(spark, data_dir)
    model = _model(inp, None)
    rates = metrics.binary_metrics(labelled_scores(inp, model)).collect()[0].asDict()
    lines = report_lines(rates)
    out = out_dir or new_run_dir(spark, "reports")
    write_report(spark, lines, f"{out}/metrics_{model.spec.model_name}")
    return spark.createDataFrame(lines, "line_no int, line string")


def evaluate(inp: Inputs, model: models.LinearModel, out_dir: str) -> DataFrame:
    """Predictions of the model, joined to labels; writes predictions, the
    report lines, the confusion matrix and the ROC points."""
    spark = inp.spark
    name = model.spec.model_name
    scored = scored_current(inp, model).cache()
    write_table(predictions_table(scored, model), f"{out_dir}/predictions_{name}")
    lab = scored.withColumn("actual", labels.encode(F.col("sentiment"))).where(
        F.col("actual").isNotNull() & F.col("prediction").isNotNull()).withColumnRenamed("prediction", "predicted").cache()
    rates = metrics.binary_metrics(lab).collect()[0].asDict()
    write_report(spark, report_lines(rates), f"{out_dir}/metrics_{name}")
    metrics.confusion_matrix(lab).write.mode("overwrite").parquet(f"{out_dir}/confusion_{name}")
    metrics.roc_curve(lab, "actual", "score").write.mode("overwrite").parquet(f"{out_dir}/roc_{name}")
    auc = metrics.roc_auc(lab, "actual", "score").collect()[0]["auc"]
    row = [(name, rates["n"], rates["tp"], rates["fp"], rates["fn"], rates["tn"], rates["accuracy"],
            rates["precision"], rates["recall"], rates["f1"], auc)]
    return spark.createDataFrame(
        row, "model_name string, n long, tp long, fp long, fn long, tn long, accuracy double, precision double, "
             "recall double, f1 double, auc double")


def evaluate_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return evaluate(inp, _model(inp, None), out_dir or new_run_dir(spark, "evaluate"))


def top_model_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest and k smallest coefficients of every saved model.

    Rank windows are partitioned by model and direction, and the rank limit
    is applied before the window shuffle.
    """
    terms = Inputs(spark, data_dir).table("model_terms").dropDuplicates(["model_name", "term"])
    pos = terms.withColumn("direction", F.lit("positive")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("model_name").orderBy(F.desc("coef"), "term")))
    neg = terms.withColumn("direction", F.lit("negative")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("model_name").orderBy(F.asc("coef"), "term")))
    cols = ["model_name", "direction", F.col("rank").cast("int").alias("rank"), "term", "coef"]
    return pos.where(F.col("rank") <= k).select(*cols).unionByName(neg.where(F.col("rank") <= k).select(*cols))


def unseen_term_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: term occurrences and the share outside the latest model's vocabulary."""
    inp = Inputs(spark, data_dir)
    model = _model(inp, None)
    cur = current_rows(inp.incoming).where(F.col("review").isNotNull()).select("review_id", "review", "received_at")
    cleaned = cleaned_for(model, cur, inp.production_stop, inp.lexicon)
    doc_terms = fx.document_terms(cleaned, "_clean", "review_id")
    tf = fx.term_counts(doc_terms, "review_id")
    vocab = model.terms.select("term", F.lit(True).alias("_known"))
    per_review = tf.join(vocab, "term", "left").groupBy("review_id").agg(
        F.sum("tf").alias("occ"), F.sum(F.when(F.col("_known").isNull(), F.col("tf")).otherwise(0)).alias("unseen"))
    days = cleaned.select("review_id", F.to_date("received_at").alias("day")).join(per_review, "review_id", "left")
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.coalesce(F.sum("occ"), F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce(F.sum("unseen"), F.lit(0)).cast("long").alias("unseen"),
    ).withColumn("unseen_share", F.coalesce(F.try_divide(F.col("unseen").cast("double"), F.col("occurrences")), F.lit(0.0)))


def version_predictions(inp: Inputs, docs: DataFrame) -> DataFrame:
    """(model_name, review_id, prediction): what every saved version with terms says of every document with a text.

    Documents are cleaned once per preset in use, their term counts joined to
    the term tables of all versions at once (each row carries its version's
    vectorizer settings), and margins aggregated per (version, review). Versions
    with hashed features or their own cleaner share nothing and are scored one by one.
    """
    docs = docs.select("review_id", "review").where("review is not null").cache()
    terms = inp.table("model_terms").dropDuplicates(["model_name", "term"])
    catalog = inp.table("model_catalog").dropDuplicates(["model_name"])
    versions = catalog.join(terms.select("model_name").distinct(), "model_name", "left_semi").collect()  # one small row a version
    shared = [v for v in versions if v.preprocessing in presets.PRESETS and v.vectorizer != models.HASHING]
    store = store_for(inp, new_run_dir(inp.spark, "models"))
    parts = [
        score_documents(docs, store.load(v.model_name), inp.production_stop, inp.lexicon).select(
            F.lit(v.model_name).alias("model_name"), "review_id", "prediction")
        for v in versions if v not in shared]
    if shared:
        parts.append(_shared_predictions(inp, docs, terms, catalog, shared))
    return reduce(DataFrame.unionByName, parts, inp.spark.createDataFrame([], "model_name string, review_id long, prediction int"))


def _shared_predictions(inp: Inputs, docs: DataFrame, terms: DataFrame, catalog: DataFrame, versions: list) -> DataFrame:
    def counted(preset: str) -> DataFrame:
        cleaned = presets.apply(docs, preset, inp.production_stop, out_col="_clean", lexicon=inp.lexicon)
        tf = fx.term_counts(fx.document_terms(cleaned, "_clean", "review_id"), "review_id")
        return tf.withColumn("preprocessing", F.lit(preset))

    tf = reduce(DataFrame.unionByName, [counted(p) for p in sorted({v.preprocessing for v in versions})])
    names = [v.model_name for v in versions]
    settings = catalog.where(F.col("model_name").isin(names)).select("model_name", "preprocessing", "vectorizer", "sublinear_tf")
    j = tf.join(terms.join(settings, "model_name"), ["term", "preprocessing"])
    is_count = F.col("vectorizer") == models.COUNT
    tfw = F.when(F.col("sublinear_tf"), F.lit(1.0) + F.log(F.col("tf"))).otherwise(F.col("tf").cast("double"))
    w = F.when(is_count, F.col("tf").cast("double")).otherwise(tfw * F.col("idf"))
    agg = j.groupBy("model_name", "review_id").agg(
        F.sum(w * F.col("coef")).alias("dot"), F.sum(w * w).alias("ss"), F.first(is_count).alias("is_count"))
    margin_part = F.when(F.col("is_count"), F.col("dot")).otherwise(F.col("dot") / F.sqrt("ss"))
    intercepts = F.create_map(*[F.lit(x) for v in versions for x in (v.model_name, float(v.intercept))])
    every = docs.select("review_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("model_name"))
    margin = F.element_at(intercepts, F.col("model_name")) + F.coalesce("m", F.lit(0.0))
    return every.join(agg.select("model_name", "review_id", margin_part.alias("m")), ["model_name", "review_id"], "left").select(
        "model_name", "review_id", (margin > 0).cast("int").alias("prediction"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved version with terms, scored on the labelled incoming reviews and ranked by accuracy."""
    inp = Inputs(spark, data_dir)
    labelled = current_rows(inp.incoming).withColumn("actual", labels.encode(F.col("sentiment"))).where("actual is not null")
    scored = version_predictions(inp, labelled).join(labelled.select("review_id", "actual"), "review_id")
    a, p = F.col("actual"), F.col("prediction")
    counts = scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"), F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"))
    rates = metrics.with_rates(counts)
    # Ranking runs over one row per version.
    rank = F.row_number().over(Window.orderBy(F.desc("accuracy"), F.asc("model_name")))
    return rates.select(rank.cast("int").alias("rank"), "model_name", "n", "accuracy", "precision", "recall", "f1")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of the scoring jobs for the latest version, written for
# versions cleaned with the basic preset (the expression presets).

SQL_LATEST = (
    "lm AS (SELECT * FROM model_catalog WHERE regexp_full_match(model_name, "
    r"'[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}_[0-9]{1,2}\.[0-9]{1,2}') "
    "AND try_strptime(model_name, '%d.%m.%Y_%H.%M') IS NOT NULL "
    "ORDER BY try_strptime(model_name, '%d.%m.%Y_%H.%M') DESC, model_name DESC LIMIT 1)"
)
SQL_CURRENT = (
    "cur AS (SELECT review_id, arg_max_null(movie_id, received_at) AS movie_id, "
    "arg_max_null(review, received_at) AS review, arg_max_null(sentiment, received_at) AS sentiment, "
    "max(received_at) AS received_at FROM incoming_reviews GROUP BY review_id)"
)
SQL_CURRENT_TERMS = (
    "ct AS (SELECT review_id, unnest(regexp_extract_all(lower(array_to_string("
    + (_c.SQL_BASIC_TOKENS) + r", ' ')), '[\pL\pN_]{2,}')) AS term FROM cur, stop WHERE review IS NOT NULL), "
    "ctf AS (SELECT review_id, term, count(*) AS tf FROM ct GROUP BY review_id, term)"
)
SQL_SCORED = (
    f"{_c.SQL_PRODUCTION_STOP}, {SQL_LATEST}, {SQL_CURRENT}, {SQL_CURRENT_TERMS}, "
    "mt AS (SELECT DISTINCT term, idf, coef FROM model_terms WHERE model_name = (SELECT model_name FROM lm)), "
    "wt AS (SELECT review_id, term, CASE WHEN lm.vectorizer = 'CountVectorizer' THEN tf "
    "ELSE (CASE WHEN lm.sublinear_tf THEN 1 + ln(tf) ELSE tf END) * idf END AS w, coef FROM ctf JOIN mt USING (term), lm), "
    "mg AS (SELECT review_id, sum(w * coef) AS dot, sqrt(sum(w * w)) AS nrm FROM wt GROUP BY review_id), "
    "sc AS (SELECT cur.*, CASE WHEN cur.review IS NULL THEN NULL ELSE lm.intercept + coalesce(CASE WHEN "
    "lm.vectorizer = 'CountVectorizer' THEN dot ELSE dot / nrm END, 0) END AS margin, lm.classifier, "
    "lm.model_name FROM cur LEFT JOIN mg USING (review_id), lm), "
    "scored AS (SELECT *, CASE WHEN classifier IN ('Logistic Regression', 'Multinomial Naive Bayes') "
    "THEN 1 / (1 + exp(-margin)) ELSE margin END AS score, "
    "CAST(CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM sc)"
)
SQL_LABELLED = (
    f"{SQL_SCORED}, lab AS (SELECT *, CAST({_c.SQL_LABEL} AS INTEGER) AS actual, prediction AS predicted "
    f"FROM scored WHERE ({_c.SQL_LABEL}) IS NOT NULL AND prediction IS NOT NULL), "
    "cnt AS (SELECT count(*) AS n, count(*) FILTER (actual = 1 AND predicted = 1) AS tp, "
    "count(*) FILTER (actual = 0 AND predicted = 1) AS fp, count(*) FILTER (actual = 1 AND predicted = 0) AS fn, "
    "count(*) FILTER (actual = 0 AND predicted = 0) AS tn FROM lab), "
    "rates AS (SELECT *, coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, "
    "coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM cnt)"
)
SQL_ROC = (
    f"{SQL_LABELLED}, rs AS (SELECT round(score, 9) AS s, count(*) FILTER (actual = 1) AS pos, "
    "count(*) FILTER (actual = 0) AS neg FROM lab GROUP BY 1), "
    "tot AS (SELECT sum(pos) AS p, sum(neg) AS q FROM rs), "
    "cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp, "
    "row_number() OVER (ORDER BY s DESC) AS point FROM rs)"
)

DECISION_SCORES_SQL = f"WITH {SQL_SCORED} SELECT review_id, margin, score, prediction FROM scored"
BATCH_PREDICT_SQL = (f"WITH {SQL_SCORED} SELECT review_id, review, CASE prediction WHEN 1 THEN 'positive' "
                     "WHEN 0 THEN 'negative' END AS predictions, score, model_name FROM scored")
BINARY_METRICS_SQL = f"WITH {SQL_LABELLED} SELECT n, accuracy, precision, recall, f1 FROM rates"
CONFUSION_MATRIX_SQL = (
    f"WITH {SQL_LABELLED} SELECT 0 AS actual, 0 AS predicted, tn AS rows FROM cnt UNION ALL SELECT 0, 1, fp FROM cnt "
    "UNION ALL SELECT 1, 0, fn FROM cnt UNION ALL SELECT 1, 1, tp FROM cnt"
)
CLASSIFICATION_REPORT_SQL = (
    f"WITH {SQL_LABELLED}, c AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0, "
    "coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0, tn + fp AS s0, tp + fn AS s1 FROM rates) "
    "SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM c "
    "UNION ALL SELECT '1', precision, recall, f1, s1 FROM c "
    "UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, n FROM c "
    "UNION ALL SELECT 'macro avg', (p0 + precision) / 2, (r0 + recall) / 2, (f0 + f1) / 2, n FROM c "
    "UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + precision * s1) / nullif(n, 0), 0), "
    "coalesce((r0 * s0 + recall * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM c"
)
ROC_CURVE_SQL = (
    f"WITH {SQL_ROC} SELECT 0 AS point, CAST('inf' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr "
    "UNION ALL SELECT CAST(point AS INTEGER), s, CASE WHEN q > 0 THEN fp / q ELSE 0 END, "
    "CASE WHEN p > 0 THEN tp / p ELSE 0 END FROM cum, tot"
)
ROC_AUC_SQL = (f"WITH {SQL_ROC} SELECT CASE WHEN any_value(p) > 0 AND any_value(q) > 0 THEN "
               "sum(neg * (2 * tp - pos)) / (2.0 * any_value(p) * any_value(q)) END AS auc FROM cum, tot")
METRICS_REPORT_SQL = (
    f"WITH {SQL_LABELLED} SELECT 1 AS line_no, 'Test Accuracy: ' || printf('%.2f', 100 * accuracy) || '%' AS line "
    "FROM rates UNION ALL SELECT 2, 'Precision: ' || printf('%.2f', 100 * precision) || '%' FROM rates "
    "UNION ALL SELECT 3, 'Recall: ' || printf('%.2f', 100 * recall) || '%' FROM rates "
    "UNION ALL SELECT 4, 'F1 Score: ' || printf('%.2f', 100 * f1) || '%' FROM rates"
)
MISCLASSIFIED_REVIEWS_SQL = (f"WITH {SQL_LABELLED} SELECT review_id, actual, predicted, margin, score, review "
                             "FROM lab WHERE actual <> predicted")
SENTIMENT_BY_MOVIE_SQL = (
    f"WITH {SQL_SCORED} SELECT movie_id, count(*) AS reviews, count(*) FILTER (prediction = 1) AS predicted_positive, "
    "count(*) FILTER (prediction = 1) / count(*) AS positive_share FROM scored WHERE prediction IS NOT NULL GROUP BY movie_id"
)
DAILY_POSITIVE_SHARE_SQL = (
    f"WITH {SQL_SCORED} SELECT CAST(received_at AS DATE) AS day, count(*) AS reviews, "
    "count(*) FILTER (prediction = 1) AS predicted_positive, count(*) FILTER (prediction = 1) / count(*) AS positive_share "
    "FROM scored WHERE prediction IS NOT NULL GROUP BY 1"
)
TRANSFORM_UNSEEN_SQL = (
    f"WITH {SQL_SCORED} SELECT review_id, term, CASE WHEN lm.vectorizer = 'CountVectorizer' THEN w "
    "ELSE w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) END AS weight FROM wt, lm"
)
UNSEEN_TERM_RATE_SQL = (
    f"WITH {SQL_SCORED}, pr AS (SELECT review_id, sum(tf) AS occ, sum(tf) FILTER (term NOT IN (SELECT term FROM mt)) AS unseen "
    "FROM ctf GROUP BY review_id) "
    "SELECT CAST(cur.received_at AS DATE) AS day, count(*) AS reviews, CAST(coalesce(sum(occ), 0) AS BIGINT) AS occurrences, "
    "CAST(coalesce(sum(unseen), 0) AS BIGINT) AS unseen, coalesce(sum(unseen) / nullif(sum(occ), 0), 0) AS unseen_share "
    "FROM cur LEFT JOIN pr USING (review_id) WHERE cur.review IS NOT NULL GROUP BY 1"
)
TOP_MODEL_TERMS_SQL = (
    "WITH t AS (SELECT DISTINCT model_name, term, coef FROM model_terms), "
    "p AS (SELECT model_name, 'positive' AS direction, row_number() OVER (PARTITION BY model_name ORDER BY coef DESC, term) AS rank, "
    "term, coef FROM t), n AS (SELECT model_name, 'negative' AS direction, row_number() OVER (PARTITION BY model_name "
    "ORDER BY coef ASC, term) AS rank, term, coef FROM t) "
    "SELECT model_name, direction, CAST(rank AS INTEGER) AS rank, term, coef FROM p WHERE rank <= 10 "
    "UNION ALL SELECT model_name, direction, CAST(rank AS INTEGER), term, coef FROM n WHERE rank <= 10"
)
LATEST_MODEL_SQL = (f"WITH {SQL_LATEST} SELECT model_name, CAST(try_strptime(model_name, '%d.%m.%Y_%H.%M') AS TIMESTAMP) "
                    "AS version_at FROM lm")
