"""Linear models that predict an alarm's crew dispatch, outcome and handling time.

Each model is trained on alarms before a cutoff, saved, and then reloaded to score later alarms.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expm1, get, greatest, lit, log1p, when

from watchdesk.functions.times import local_time_literal, seconds_between
from watchdesk.models.features import NUMERIC_FEATURES, FEATURES, alarm_traits
from watchdesk.plans.star import StarSchema
from watchdesk.runtime import ScratchSpace, materialize, create_local_dataframe

TRAINING_END = datetime(2019, 1, 1)

NUM_HASH_FEATURES = 512
MAX_ITERATIONS = 25
L2_REG_PARAM = 0.003


class AlarmModel(ABC):
    """Base class for models that predict a single target for each alarm."""

    @abstractmethod
    def truth(self) -> Column:
        """Return the ground-truth label, aliased to its output column name; null if unknown."""

    @abstractmethod
    def target(self, label: Column) -> Column:
        """Convert the ground-truth label to the training target."""

    @abstractmethod
    def learners(self) -> list[Estimator]:
        """Return the pipeline stages to fit on the ``features``, ``target`` and ``weight`` columns."""

    @abstractmethod
    def prediction(self, model: PipelineModel) -> Column:
        """Build the prediction column from the fitted pipeline's output."""

    def examples(self, alarms: DataFrame, target: Column) -> DataFrame:
        """Aggregate alarms with identical features and target into one training example, weighted by count."""
        return alarms.groupBy(*FEATURES, target.alias("target")).agg(
            count("*").alias("weight")
        )

    def fit_and_score(
        self, star: StarSchema, model_dir: str, training_end: datetime = TRAINING_END
    ) -> DataFrame:
        """Train, save to the new directory ``model_dir``, and return later alarms with labels and predictions."""
        alarms = materialize(
            alarm_traits(star).select("alarm_id", self.truth(), "created", *FEATURES),
            "alarm_traits",
        )
        label_col = alarms.columns[1]
        is_training = col("created") < local_time_literal(training_end)
        self._fit(
            alarms.filter(is_training).dropna(subset=label_col),
            self.target(col(label_col)),
        ).save(model_dir)
        return self._score(alarms.filter(~is_training).drop("created"), model_dir)

    def score(self, star: StarSchema, model_dir: str, since: datetime) -> DataFrame:
        """Score alarms created at or after ``since`` with a saved model, returning labels and predictions."""
        alarms = alarm_traits(star).filter(col("created") >= local_time_literal(since))
        return self._score(
            alarms.select("alarm_id", self.truth(), *FEATURES), model_dir
        )

    def _fit(self, alarms: DataFrame, target: Column) -> PipelineModel:
        with ScratchSpace(alarms.sparkSession) as scratch:
            examples = scratch.keep(self.examples(alarms, target), "examples")
            if examples.isEmpty():
                # Spark cannot fit an empty dataset. One placeholder row gives a model that predicts zero or a null code.
                placeholder = create_local_dataframe(
                    alarms.sparkSession,
                    [([], *[0.0] * len(NUMERIC_FEATURES), None, 1)],
                    examples.schema,
                )
                examples = placeholder.fillna(0).fillna("")
            hashing_tf = HashingTF(
                inputCol="traits", outputCol="hashed", numFeatures=NUM_HASH_FEATURES
            )
            assembler = VectorAssembler(
                inputCols=["hashed", *NUMERIC_FEATURES], outputCol="features"
            )
            return Pipeline(stages=[hashing_tf, assembler, *self.learners()]).fit(
                examples
            )

    def _score(self, alarms: DataFrame, model_dir: str) -> DataFrame:
        model = PipelineModel.load(model_dir)
        return model.transform(alarms).select(
            *alarms.drop(*FEATURES).columns, self.prediction(model)
        )


class DispatchModel(AlarmModel):
    """Predicts the probability that an alarm needs a crew, so operators can prioritize it."""

    def truth(self) -> Column:
        return col("dispatched_at").isNotNull().alias("was_dispatched")

    def target(self, label: Column) -> Column:
        return label.cast("double")

    def learners(self) -> list[Estimator]:
        return [_build_classifier("binomial", "target")]

    def prediction(self, model: PipelineModel) -> Column:
        return vector_to_array(col("probability"))[1].alias("dispatch_score")


class OutcomeModel(AlarmModel):
    """Predicts the most likely outcome code among those seen in training."""

    def truth(self) -> Column:
        return col("result_code")

    def target(self, label: Column) -> Column:
        return label.cast("string")

    def learners(self) -> list[Estimator]:
        indexer = StringIndexer(
            inputCol="target", outputCol="outcome_no", stringOrderType="alphabetAsc"
        )
        return [indexer, _build_classifier("multinomial", "outcome_no")]

    def prediction(self, model: PipelineModel) -> Column:
        codes = lit(list(model.stages[-2].labels))
        return (
            get(codes, col("prediction").cast("int"))
            .try_cast("bigint")
            .alias("predicted_code")
        )


class HandlingTimeModel(AlarmModel):
    """Predicts the typical time to close an alarm, in seconds, as a baseline for detecting slow handling."""

    def truth(self) -> Column:
        elapsed = seconds_between(col("created"), col("closed_at"))
        return when(elapsed >= 0, elapsed).alias("handling_seconds")

    def target(self, label: Column) -> Column:
        """Log-transform the duration to limit the influence of alarms left open for days."""
        return log1p(label)

    def examples(self, alarms: DataFrame, target: Column) -> DataFrame:
        """Return one example per alarm. Least squares takes a single pass, so pre-aggregating would save nothing."""
        return alarms.select(*FEATURES, target.alias("target"), lit(1).alias("weight"))

    def learners(self) -> list[Estimator]:
        return [
            LinearRegression(
                labelCol="target",
                weightCol="weight",
                regParam=L2_REG_PARAM,
                solver="normal",
            )
        ]

    def prediction(self, model: PipelineModel) -> Column:
        return expm1(greatest("prediction", lit(0.0))).alias("predicted_seconds")


def _build_classifier(family: str, label_col: str) -> LogisticRegression:
    return LogisticRegression(
        family=family,
        labelCol=label_col,
        weightCol="weight",
        regParam=L2_REG_PARAM,
        maxIter=MAX_ITERATIONS,
    )
