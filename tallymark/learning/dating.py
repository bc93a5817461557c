"""Predict a headline's publication year from its terms with multinomial naive Bayes.

The model is a DataFrame with one row per term, so it scales to any vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline_outer,
    lit,
    log,
    log1p,
    min_by,
    rint,
    size,
    struct,
    substring,
    when,
    zeroifnull,
)

from tallymark.functions.numbers import MILLION
from tallymark.functions.sets import coalesce_to_empty_array
from tallymark.operators.joins import join_lookup, repartition_by_keys
from tallymark.operators.terms import (
    explode_distinct_terms,
    term_counts,
    tokenize_by_period,
)
from tallymark.runtime.scratch import materialize, materialize_with_metric

# Maximum number of weights (one per term and year) to broadcast.
BROADCAST_WEIGHTS = 1_000_000
# Approximate upper limit on the number of weights aggregated per task.
WEIGHTS_PER_TASK = 4_000_000

# Pseudo-count added to each term, distributed across years by their share of all term occurrences.
_SMOOTHING = 10.0
# Sentinel term that adds the year priors to every headline. Real terms are never empty.
_PRIOR = ""


def predict_headline_year(
    headlines: DataFrame, stopwords: DataFrame, first_test_day: int
) -> DataFrame:
    """Return ``headline_id, period, predicted_period`` for headlines outside the training set.

    The model is trained on headlines with a full date before ``first_test_day`` of their month.
    Later headlines form the test set. Those without a full date have a null period and also get a
    prediction.
    """
    date = when(col("pub_date").rlike(r"\A[0-9]{8}\z"), col("pub_date"))
    corpus = tokenize_by_period(headlines, substring(date, 1, 4), "headline")
    in_training = (substring(date, 7, 2).try_cast("int") < first_test_day).eqNullSafe(
        True
    )
    model = train_year_model(corpus.filter(in_training), stopwords)
    return apply_year_model(model, corpus.filter(~in_training))


def train_year_model(corpus: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``term, evidence``: each term's log-odds contribution to every year it occurs in."""
    counts, periods = term_counts(corpus, stopwords)
    year_shares = _normalize_shares(
        counts.groupBy("period").agg(F.sum("tf").alias("share"))
    )
    lift = log1p(col("tf") / (_SMOOTHING * col("share")))
    weights = join_lookup(counts, year_shares, ["period"]).select(
        "term", _build_evidence_struct(lift)
    )

    priors = _normalize_shares(periods.withColumnRenamed("n_texts", "share"))
    weights = weights.union(
        priors.select(lit(_PRIOR), _build_evidence_struct(log("share")))
    )
    return weights.groupBy("term").agg(collect_list("evidence").alias("evidence"))


def apply_year_model(model: DataFrame, corpus: DataFrame) -> DataFrame:
    """Predict the most likely year for each headline, breaking ties by earliest year.

    Terms that occur in the most years are broadcast, so their evidence is attached only after the
    shuffle, in the task that aggregates the headline. Other terms are joined to the model first.
    """
    model, n_years = materialize_with_metric(
        model, coalesce(F.max(size("evidence")), lit(1))
    )
    top_terms = model.orderBy(desc(size("evidence")), "term").limit(
        BROADCAST_WEIGHTS // n_years
    )
    common = broadcast(materialize(top_terms).withColumnRenamed("evidence", "common"))

    tokens = array_append(coalesce_to_empty_array("tokens"), _PRIOR).alias("tokens")
    corpus, n_tokens = materialize_with_metric(
        corpus.select("headline_id", "period", tokens),
        zeroifnull(F.sum(size("tokens"))),
    )
    terms = explode_distinct_terms(corpus)
    rare = join_lookup(terms.join(common, "term", "left_anti"), model, ["term"])
    terms = rare.unionByName(
        terms.join(common, "term", "left_semi"), allowMissingColumns=True
    )
    terms = repartition_by_keys(
        terms, "headline_id", at_least=n_tokens * n_years // WEIGHTS_PER_TASK
    )
    evidence = terms.join(common, "term", "left").select(
        "headline_id", "period", inline_outer(coalesce("evidence", "common"))
    )
    odds = evidence.groupBy("headline_id", "period", "year").agg(
        F.sum("weight").alias("odds")
    )
    # Out-of-vocabulary terms produce a row with a null year, which must be excluded from ranking.
    sort_key = when(col("year").isNotNull(), struct(-col("odds"), "year"))
    predicted_year = min_by("year", sort_key)
    return odds.groupBy("headline_id", "period").agg(
        predicted_year.alias("predicted_period")
    )


def _normalize_shares(years: DataFrame) -> DataFrame:
    return years.withColumn("share", col("share") / years.agg(F.sum("share")).scalar())


def _build_evidence_struct(log_odds: Column) -> Column:
    # Fixed-point sums are order-independent, so identical term sets get identical predictions.
    weight = rint(log_odds * MILLION).cast("long").alias("weight")
    return struct(col("period").alias("year"), weight).alias("evidence")
