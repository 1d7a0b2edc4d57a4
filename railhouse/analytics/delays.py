"""Model the feed's systematic error to correct its arrival predictions.

Delay grows in proportion to the prediction horizon. The rate varies by hour of day and by line,
so the model is

    delay = offset + horizon * (rate + hour_rate + line_rate)

Each term is fitted to the residuals of the previous terms. Clock errors in the feed produce extreme
horizons and delays, so the base regression uses medians and outliers are down-weighted when fitting
the remaining terms.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.calls import TRAIN_STATION_KEYS, predictions_with_outcome
from railhouse.functions.times import DAY, HOUR, epoch_to_timestamp_ntz
from railhouse.operators.joins import skew_join
from railhouse.scratch import checkpoint_frame, materialize_parquet

# Cauchy weight scale: an example's weight is 0.5 at this multiple of the median absolute residual.
_HALF_WEIGHT_DISTANCE = 10
_LINE_PASSES = 3

# Shrinks the rates of sparsely observed hours and lines towards 0, equivalent to adding this many
# seconds of horizon with zero residual delay.
_PRIOR_SECONDS = HOUR

_FEATURES = (
    "greatest(expected - made, 0) AS horizon",
    f"pmod(made, {DAY}) div {HOUR} AS hour",
)


@dataclass(frozen=True)
class DelayModel:
    """Fitted model parameters. Rates are DataFrames because the number of lines is unbounded."""

    offset: float
    rate: float
    hour_rates: DataFrame
    line_rates: DataFrame
    median_delay: float

    @classmethod
    def fit(cls, training_df: DataFrame) -> "DelayModel":
        """Fit the model to rows with ``line_name``, ``made``, ``expected`` and ``delay``."""
        features_df = training_df.selectExpr("*", *_FEATURES)
        offset, rate, median_delay = _fit_resistant_line(features_df)
        residual = F.col("delay") - offset - F.col("horizon") * rate
        residual_scale = max(
            features_df.select(_approx_median(F.abs(residual))).first()[0], 1.0
        )
        weight = 1 / (1 + F.pow(residual / (_HALF_WEIGHT_DISTANCE * residual_scale), 2))
        line_hour_df = checkpoint_frame(
            features_df.groupBy("line_name", "hour").agg(
                F.sum(weight * residual).alias("unexplained"),
                F.sum(weight * F.col("horizon")).alias("horizon"),
            )
        )
        regularized_rate = F.expr(
            f"sum(unexplained) / (sum(horizon) + {_PRIOR_SECONDS})"
        )
        hour_rates = line_hour_df.groupBy("hour").agg(
            regularized_rate.alias("hour_rate")
        )
        line_rates = (
            line_hour_df.join(hour_rates, "hour")
            .withColumn("unexplained", F.expr("unexplained - horizon * hour_rate"))
            .groupBy("line_name")
            .agg(regularized_rate.alias("line_rate"))
        )
        return cls(offset, rate, hour_rates, line_rates, median_delay)

    def predict(self, predictions_df: DataFrame) -> DataFrame:
        """Add ``predicted_delay`` to rows with ``line_name``, ``made`` and ``expected``."""
        rate = F.expr("coalesce(hour_rate, 0) + coalesce(line_rate, 0)") + self.rate
        return (
            skew_join(
                predictions_df.selectExpr("*", *_FEATURES),
                self.line_rates,
                "line_name",
                "left",
            )
            # Safe to broadcast: at most 24 rows, one per hour.
            .join(F.broadcast(self.hour_rates), "hour", "left")
            .withColumn("predicted_delay", F.col("horizon") * rate + self.offset)
            .select(*predictions_df.columns, "predicted_delay")
        )


def _fit_resistant_line(features_df: DataFrame) -> tuple[float, float, float]:
    """Fit Tukey's resistant line and return its intercept, its slope and the median delay.

    The fit uses the medians of the lower and upper horizon terciles. It is refined iteratively on
    the residuals, since outliers shift the medians slightly.
    """
    horizon, delay = F.col("horizon"), F.col("delay")
    lower_cutoff, upper_cutoff = features_df.select(
        F.percentile_approx(horizon, [1 / 3, 2 / 3])
    ).first()[0] or (0, 0)
    tercile_conditions = (
        horizon <= lower_cutoff,
        (horizon >= upper_cutoff) & (horizon > lower_cutoff),
    )

    def get_tercile_medians(value: Column) -> list[Column]:
        return [
            _approx_median(F.when(condition, value)) for condition in tercile_conditions
        ]

    x_left, x_right, median_delay = features_df.select(
        *get_tercile_medians(horizon), _approx_median(delay)
    ).first()
    offset = rate = 0.0
    for _ in range(_LINE_PASSES):
        residual_left, residual_right = features_df.select(
            *get_tercile_medians(delay - horizon * rate)
        ).first()
        slope_delta = (
            (residual_right - residual_left) / (x_right - x_left)
            if x_right > x_left
            else 0.0
        )
        offset = residual_left - slope_delta * x_left
        rate = rate + slope_delta
    return offset, rate, median_delay


def _approx_median(value: Column) -> Column:
    return F.coalesce(F.percentile_approx(value, 0.5), F.lit(0.0))


def correct_predictions(archive: DataFrame, train_before: datetime) -> DataFrame:
    """Train on calls that ended before ``train_before`` (UTC) and correct the remaining predictions.

    Each distinct prediction gets the model's ``predicted_delay``, the ``actual_delay`` and
    ``baseline_delay``, the median delay of the training set.
    """
    examples_df = materialize_parquet(predictions_with_outcome(archive).distinct())
    is_training = F.col("call_ended") < train_before.replace(tzinfo=UTC).timestamp()
    model = DelayModel.fit(examples_df.filter(is_training))
    return model.predict(examples_df.filter(~is_training)).select(
        *TRAIN_STATION_KEYS,
        epoch_to_timestamp_ntz("made").alias("predicted_at"),
        epoch_to_timestamp_ntz("expected").alias("expected_arrival"),
        F.col("delay").alias("actual_delay"),
        "predicted_delay",
        F.lit(model.median_delay).alias("baseline_delay"),
    )


def evaluate_corrections(corrected_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error (seconds) of the model, baseline and raw feed."""
    return corrected_df.agg(
        F.expr("count(*) AS predictions_scored"),
        F.expr("avg(abs(actual_delay - predicted_delay)) AS model_error"),
        F.expr("avg(abs(actual_delay - baseline_delay)) AS baseline_error"),
        F.expr("avg(abs(actual_delay)) AS uncorrected_error"),
    )
