"""Late-payment risk scoring for installments."""

import math
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.bookkeeping.books import KEYS, MAY, Books
from instep.operators.joins import lookup
from instep.sources.storage import cached, materialize

INSTALLMENT_KEYS = KEYS["installment"]

# Pseudo-count used to smooth each payment method's late rate toward the overall rate.
PRIOR_WEIGHT = 2

# Standardized features are clipped at MAX_Z_SCORE and grouped into bins of BIN_WIDTH for training.
MAX_Z_SCORE = 3
BIN_WIDTH = 0.25

# A small ridge penalty keeps the fit solvable under collinearity or perfect separation.
RIDGE_PENALTY = 1e-4


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _deviance(probability: Column) -> Column:
    """Return the weighted binomial deviance of a predicted probability over the training bins."""
    label, epsilon = F.col("label"), F.lit(1e-300)
    log_likelihood = label * F.log(F.greatest(probability, epsilon)) + (
        1 - label
    ) * F.log(F.greatest(1 - probability, epsilon))
    return -2 * F.sum(F.col("weight") * log_likelihood)


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    """Return a feature's clipped z-score, imputing nulls with the mean."""
    z_score = F.zeroifnull((value - mean) / stddev)
    return F.greatest(F.least(z_score, F.lit(MAX_Z_SCORE)), F.lit(-MAX_Z_SCORE))


def _fit_coefficients(
    paid: DataFrame,
    method_offsets: DataFrame,
    features: Mapping[str, Column],
    sample_size: int,
) -> dict[str, float]:
    """Fit logistic regression coefficients, using each payment method's log-odds as an offset.

    Training uses counts aggregated by binned features, so iterations do not rescan the history.
    Returns an empty dict unless the deviance drops by more than the Bayesian information criterion (BIC) penalty.
    """
    binned_features = [
        (F.rint(value / BIN_WIDTH) * BIN_WIDTH).alias(name)
        for name, value in features.items()
    ]
    bin_counts = paid.groupBy("method", *binned_features).agg(
        F.count("*").alias("weight"), F.avg("late").alias("label")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        offsetCol="base",
        fitIntercept=False,
        regParam=RIDGE_PENALTY,
        tol=1e-3,
    )
    with cached(bin_counts.join(method_offsets, "method")) as bins:

        def improves_bic(probability: Column) -> bool:
            deviance_reduction = bins.agg(
                _deviance(_sigmoid(F.col("base"))) - _deviance(probability)
            ).first()[0]
            return deviance_reduction > len(features) * math.log(sample_size)

        # No fit beats the saturated model (each bin's observed rate). If that fails BIC, the fit may be degenerate.
        if not improves_bic(F.col("label")):
            return {}
        model = estimator.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                bins
            )
        )
        coefficients = dict(zip(features, map(float, model.coefficients), strict=True))
        fitted_log_odds = F.col("base") + sum(
            F.col(name) * coefficient for name, coefficient in coefficients.items()
        )
        return coefficients if improves_bic(_sigmoid(fitted_log_odds)) else {}


def score_late_payment_risk(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Add a late-payment ``risk`` column to ``upcoming``, training on the paid installments in ``history``.

    The model is a logistic regression on payment method, log amount and log installment number.
    """
    # Wrap the payment method in a struct so grouping and joining on it are null-safe.
    method_key = {"method": F.struct("pay_method")}
    paid = history.dropna(subset=["paid_on"]).withColumns(
        method_key | {"late": F.expr("int(paid_on > due_on)")}
    )
    log_features = {"size": F.log("amount"), "position": F.log("installment_no")}
    stat_exprs = [
        F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features.values()
    ]
    sample_size, late_count, *feature_stats = paid.agg(
        F.count("*"), F.count_if(F.col("late") == 1), *stat_exprs
    ).first()

    overall_rate = (late_count + 1) / (sample_size + 2)
    smoothed_rate = (F.sum("late") + PRIOR_WEIGHT * overall_rate) / (
        F.count("*") + PRIOR_WEIGHT
    )
    # Materialize so Spark knows the table's size and can broadcast it when small, avoiding a shuffle of installments.
    method_offsets = materialize(
        paid.groupBy("method").agg(_log_odds(smoothed_rate).alias("base"))
    )
    features = {
        name: _standardize(value, mean, stddev)
        for (name, value), (mean, stddev) in zip(
            log_features.items(), feature_stats, strict=True
        )
        if stddev
    }
    coefficients = (
        _fit_coefficients(paid, method_offsets, features, sample_size)
        if features
        else {}
    )
    offset = F.coalesce("base", _log_odds(F.lit(overall_rate)))
    log_odds = offset + sum(
        features[name] * coefficient for name, coefficient in coefficients.items()
    )
    with_offsets = lookup(
        upcoming.withColumns(method_key), method_offsets, ["method"], INSTALLMENT_KEYS
    )
    return with_offsets.select(*upcoming.columns, _sigmoid(log_odds).alias("risk"))


def late_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score installments due from May onward using the payment history of those due earlier."""
    required_columns = [*INSTALLMENT_KEYS, "due_on", "paid_on", "amount", "pay_method"]
    installments = materialize(
        Books(spark, data_dir).live("installment").select(required_columns)
    )
    is_historical = F.col("due_on") < MAY.date()
    upcoming = installments.filter(~is_historical).drop("paid_on")
    return score_late_payment_risk(installments.filter(is_historical), upcoming).select(
        *INSTALLMENT_KEYS, "risk"
    )
