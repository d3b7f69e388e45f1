"""Factor model persistence and the daily job that retrains and publishes the model."""

import logging
import uuid
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from playmart.functions.numbers import null_to_zero
from playmart.operators.evaluation import Backtest
from playmart.operators.factors import FactorModel, FactorSettings, train
from playmart.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class ModelRelease:
    """The active factor model and its recommendations, published together atomically.

    Each model is first written to its own folder. The recommendations are then committed with a
    reference to that folder, so a failure at any point leaves the previous model and table in use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.recommendations = VersionedTable(spark, f"{folder}/recommendations")

    def publish(
        self, model: FactorModel, listens: DataFrame, **metadata: object
    ) -> DataFrame:
        """Publish ``model`` and return its recommendations, which exclude tracks in ``listens``."""
        model_dir = f"models/{uuid.uuid4().hex}"
        model.users.write.parquet(f"{self.folder}/{model_dir}/users")
        model.tracks.write.parquet(f"{self.folder}/{model_dir}/tracks")
        self.recommendations.replace(
            model.recommend(listens), model=model_dir, notes=metadata
        )
        return self.recommendations.read()

    def model(self) -> FactorModel:
        """Load the released model for scoring without retraining."""
        path = f"{self.folder}/{self.recommendations.properties()['model']}"
        return FactorModel(
            self.spark.read.parquet(f"{path}/users"),
            self.spark.read.parquet(f"{path}/tracks"),
        )

    def notes(self) -> dict[str, object]:
        """Return the release metadata, such as its settings, run date and metrics."""
        return self.recommendations.properties()["notes"]


def retrain(
    plays: DataFrame,
    folder: str,
    run_date: date,
    cutoff: date,
    settings: FactorSettings,
) -> DataFrame:
    """Evaluate the model on plays after ``cutoff``, then refit it on all plays and release it.

    Returns one row comparing the model's hit rate with the popularity baseline.
    """
    backtest = Backtest.split(plays, cutoff, numbered=True)
    eval_model = train(backtest.training, settings)
    eval_model = replace(
        eval_model,
        users=eval_model.users.join(backtest.judged_users(), "user_id", "left_semi"),
    )
    baseline = backtest.accuracy(backtest.popularity_baseline()).first()
    metrics = {
        "train_plays": backtest.training.agg(null_to_zero(F.sum("playcount"))).first()[
            0
        ],
        "judged_users": baseline.judged_users,
        "baseline_hit_rate": baseline.hit_rate,
        "model_hit_rate": backtest.accuracy(eval_model.recommend(backtest.training))
        .first()
        .hit_rate,
    }
    logger.info("backtest for %s: %s", run_date, metrics)

    published_df = ModelRelease(plays.sparkSession, folder).publish(
        train(backtest.overall, settings),
        backtest.overall,
        run_date=str(run_date),
        settings=asdict(settings),
        metrics=metrics,
    )
    return published_df.agg(
        lit(run_date).alias("run_date"),
        *[
            lit(value).cast("double" if name.endswith("_rate") else "long").alias(name)
            for name, value in metrics.items()
        ],
        count("*").alias("published_rows"),
    )
