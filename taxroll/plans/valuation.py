"""Tax-value models: the modelling table, baselines, two generalized linear models, feature
selection, predictions, error reports and scoring of the current roll.

Every fit uses training rows only, so validation and test rows can never change a model.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll import presets
from taxroll.functions.columns import flag, is_missing
from taxroll.operators.distributions import histogram
from taxroll.operators.features import MinMaxScaling, fit_min_max
from taxroll.operators.joins import local_frame
from taxroll.operators.metrics import (
    constant_errors,
    regression_errors,
    residuals,
    rmse_by,
    verdict,
)
from taxroll.operators.models import (
    LinearModel,
    fit_poisson,
    least_squares,
    moment_statistics,
    terms_frame,
)
from taxroll.operators.quantiles import exact_percentiles
from taxroll.operators.selection import recursive_elimination, select_k_best
from taxroll.plans.properties import split_rows
from taxroll.plans.roll import current_parcels_of
from taxroll.session import materialize, new_table_path
from taxroll.sources.tables import read_parcels

MODELS = ("glm_gaussian", "glm_poisson")


def feature_expressions(scaling: MinMaxScaling, bedrooms: Column, bathrooms: Column,
                        area: Column, year: Column, county: Column) -> dict[str, Column]:
    """The candidate features from the raw measures, scaled with the fitted train range."""
    return {
        "finished_sqft": scaling.expression("finished_sqft", area),
        "build_year": scaling.expression("build_year", year),
        "county_los_angeles": flag(county == F.lit("Los Angeles")),
        "county_ventura": flag(county == F.lit("Ventura")),
        "three_bed_less": flag(bedrooms < 4),
        "four_bed_more": flag(bedrooms > 3),
        "twohalf_bath_less": flag(bathrooms < 3),
        "three_bath_more": flag(bathrooms >= 3),
    }


def split_features(scaling: MinMaxScaling) -> dict[str, Column]:
    """The candidate features from the columns of the split table."""
    return feature_expressions(scaling, F.col("num_bedroom"), F.col("num_bathroom"),
                               F.col("finished_sqft"), F.col("build_year"), F.col("county"))


def model_features(split_rows: DataFrame, scaling: MinMaxScaling, kept: Sequence[str] = ()) -> DataFrame:
    """One row per split row: parcelid, split, the eight candidate features, the label and the ``kept`` columns."""
    feats = split_features(scaling)
    return split_rows.select(
        "parcelid", "split",
        *[feats[name].alias(name) for name in presets.CANDIDATE_FEATURES],
        F.col(presets.LABEL),
        *kept,
    )


@dataclass(frozen=True)
class FinalModel:
    """The least-squares model and the train range its features are scaled with."""

    scaling: MinMaxScaling
    gaussian: LinearModel

    def prediction(self) -> Column:
        """The predicted tax value of a row of the split table."""
        return self.gaussian.prediction(split_features(self.scaling))

    def to_json(self) -> str:
        return json.dumps({
            "scaling": {"columns": self.scaling.columns, "mins": self.scaling.mins, "maxs": self.scaling.maxs},
            "gaussian": self.gaussian.to_json()})

    @staticmethod
    def from_json(text: str) -> FinalModel:
        stored = json.loads(text)
        scaling = MinMaxScaling(*[tuple(stored["scaling"][k]) for k in ("columns", "mins", "maxs")])
        return FinalModel(scaling, LinearModel.from_json(stored["gaussian"]))


@dataclass(frozen=True)
class ValuationModels(FinalModel):
    """The final model with those it is compared to."""

    poisson: LinearModel
    train_mean: float
    train_median: float


def fit_final_model(split_rows: DataFrame) -> tuple[FinalModel, DataFrame]:
    """Fit the scaling and the least-squares model on the training rows. Returns them and the
    modelling table of every split."""
    scaling = fit_min_max(split_rows.where(F.col("split") == "train"), presets.SCALED_MEASURES)
    features = model_features(split_rows, scaling)
    stats = moment_statistics(features.where(F.col("split") == "train"), presets.MODEL_FEATURES, presets.LABEL)
    return FinalModel(scaling, least_squares(stats, presets.MODEL_FEATURES, presets.LABEL)), features


def fit_valuation(split_rows: DataFrame) -> tuple[ValuationModels, DataFrame]:
    """Fit the scaling, both GLMs and both baselines on the training rows. Returns the models
    and the modelling table of every split."""
    final, features = fit_final_model(split_rows)
    train = features.where(F.col("split") == "train")
    poisson = fit_poisson(train, presets.MODEL_FEATURES, presets.LABEL)
    mean = train.agg(F.avg(presets.LABEL)).first()[0]
    median = exact_percentiles(train, presets.LABEL, [0.5]).collect()[0]["value"]
    return ValuationModels(final.scaling, final.gaussian, poisson, float(mean), float(median)), features


def save_model(spark: SparkSession, model: FinalModel, path: str) -> None:
    """Store the final model and its scaling as one JSON text row."""
    schema = T.StructType([T.StructField("value", T.StringType())])
    local_frame(spark, [(model.to_json(),)], schema).coalesce(1).write.mode("overwrite").text(path)


def load_model(spark: SparkSession, path: str) -> FinalModel:
    return FinalModel.from_json(spark.read.text(path).collect()[0]["value"])


def predictions(features: DataFrame, models: ValuationModels) -> DataFrame:
    """One row per feature row and model: parcelid, split, tax_value, model, yhat."""
    entries = F.array(
        F.struct(F.lit("glm_gaussian").alias("model"), models.gaussian.prediction().alias("yhat")),
        F.struct(F.lit("glm_poisson").alias("model"), models.poisson.prediction().alias("yhat")),
    )
    return features.select("parcelid", "split", presets.LABEL, F.inline(entries))


def model_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table of every split, scaled with the train range."""
    rows = split_rows(spark, tables_dir)
    scaling = fit_min_max(rows.where(F.col("split") == "train"), presets.SCALED_MEASURES)
    return model_features(rows, scaling)


def _fitted(spark: SparkSession, tables_dir: str) -> tuple[ValuationModels, DataFrame]:
    return fit_valuation(split_rows(spark, tables_dir))


def valuation_model_report(models: ValuationModels, features: DataFrame) -> DataFrame:
    """RMSE of each model and baseline on train and validate, and of the final model on test."""
    entries = F.array(
        F.struct(F.lit("baseline_mean").alias("model"), F.lit(models.train_mean).alias("yhat")),
        F.struct(F.lit("baseline_median").alias("model"), F.lit(models.train_median).alias("yhat")),
        F.struct(F.lit("glm_gaussian").alias("model"), models.gaussian.prediction().alias("yhat")),
        F.struct(F.lit("glm_poisson").alias("model"), models.poisson.prediction().alias("yhat")),
    )
    long = features.select("split", presets.LABEL, F.inline(entries)).where(
        F.col("split").isin("train", "validate")
        | ((F.col("split") == "test") & (F.col("model") == "glm_gaussian")))
    return rmse_by(long, presets.LABEL, "yhat", ["model", "split"]).select("model", "split", "n", "rmse")


def valuation_model_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both GLMs and both baselines on train and report RMSE by split; the report is
    written as a table."""
    models, features = _fitted(spark, tables_dir)
    return materialize(valuation_model_report(models, features), "valuation_model_report")


def predict_tax_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fitted GLM's prediction for every prepared row of every split."""
    models, features = _fitted(spark, tables_dir)
    return predictions(features, models)


def select_k_best_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three candidate features with the highest univariate F score on train."""
    features = model_features_job(spark, tables_dir).where(F.col("split") == "train")
    stats = moment_statistics(features, presets.CANDIDATE_FEATURES, presets.LABEL)
    rows = select_k_best(stats, presets.CANDIDATE_FEATURES, presets.LABEL, k=3)
    schema = T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("r", T.DoubleType()), T.StructField("f", T.DoubleType()),
        T.StructField("selected", T.BooleanType())])
    return local_frame(spark, rows, schema)


def recursive_elimination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three features chosen by recursive elimination with least squares on train."""
    features = model_features_job(spark, tables_dir).where(F.col("split") == "train")
    stats = moment_statistics(features, presets.CANDIDATE_FEATURES, presets.LABEL)
    rows = recursive_elimination(stats, presets.CANDIDATE_FEATURES, presets.LABEL, k=3)
    schema = T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("round", T.IntegerType()), T.StructField("selected", T.BooleanType())])
    return local_frame(spark, rows, schema)


def glm_gaussian_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the normal-identity GLM (least squares) of tax value on train."""
    features = model_features_job(spark, tables_dir).where(F.col("split") == "train")
    stats = moment_statistics(features, presets.MODEL_FEATURES, presets.LABEL)
    return terms_frame(spark, least_squares(stats, presets.MODEL_FEATURES, presets.LABEL))


def glm_poisson_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the Poisson log-link GLM of tax value on train."""
    features = model_features_job(spark, tables_dir).where(F.col("split") == "train")
    return terms_frame(spark, fit_poisson(features, presets.MODEL_FEATURES, presets.LABEL))


def _train_gaussian_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, features = fit_final_model(split_rows(spark, tables_dir))
    return features.where(F.col("split") == "train").select(
        "parcelid", presets.LABEL, model.gaussian.prediction().alias("yhat"))


def residuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals of the final model and of the mean baseline on the training rows."""
    preds = _train_gaussian_predictions(spark, tables_dir)
    return residuals(preds, presets.LABEL, "yhat").select(
        "parcelid", presets.LABEL, "yhat", "residual", "baseline_residual")


def residual_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-bin histograms of model and mean-baseline residuals on train, each with own edges."""
    res = residuals(_train_gaussian_predictions(spark, tables_dir), presets.LABEL, "yhat")
    long = res.select(F.inline(F.array(
        F.struct(F.lit("residual").alias("kind"), F.col("residual").alias("value")),
        F.struct(F.lit("baseline_residual").alias("kind"), F.col("baseline_residual").alias("value")),
    )))
    return histogram(long, "value", bins=10, by=["kind"])


def regression_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error sums and fit measures of each GLM on each split."""
    models, features = _fitted(spark, tables_dir)
    return regression_errors(predictions(features, models), presets.LABEL, "yhat",
                             by=["model", "split"])


def _baseline_errors(rows: DataFrame, train_mean: float) -> DataFrame:
    return constant_errors(rows, presets.LABEL, train_mean, ["split"])


def baseline_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the train-mean baseline on each split; no model is fitted."""
    rows = split_rows(spark, tables_dir)
    train_mean = rows.where(F.col("split") == "train").agg(F.avg(presets.LABEL)).first()[0]
    return _baseline_errors(rows, train_mean)


def better_than_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each GLM beat the train-mean baseline on each split?"""
    models, features = _fitted(spark, tables_dir)
    model_rmse = rmse_by(predictions(features, models), presets.LABEL, "yhat",
                         ["model", "split"]).withColumnRenamed("rmse", "rmse_model").drop("n")
    base = _baseline_errors(features, models.train_mean).select("split", F.col("rmse").alias("rmse_baseline"))
    joined = model_rmse.join(F.broadcast(base), "split")
    return joined.select("model", "split", "rmse_model", "rmse_baseline",
                         verdict(F.col("rmse_model"), F.col("rmse_baseline")).alias("verdict"))


def scorable(current: DataFrame) -> DataFrame:
    """The parcels with complete room counts, area and build year."""
    return current.where(~is_missing("bedroomcnt") & ~is_missing("bathroomcnt")
                         & ~is_missing("calculatedfinishedsquarefeet") & ~is_missing("yearbuilt"))


def current_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every parcel with the measures that the model takes."""
    return current_parcels_of(read_parcels(spark, tables_dir).select(
        "id", "parcelid", "assessmentyear", "bedroomcnt", "bathroomcnt",
        "calculatedfinishedsquarefeet", "yearbuilt"))


def score_parcels(current: DataFrame, models: FinalModel) -> DataFrame:
    """Predict the final model for every scorable parcel; features are built from the raw columns
    with the stored train range."""
    feats = feature_expressions(models.scaling, F.col("bedroomcnt"), F.col("bathroomcnt"),
                                F.col("calculatedfinishedsquarefeet"), F.col("yearbuilt"),
                                F.lit(None).cast("string"))
    return scorable(current).select("parcelid", models.gaussian.prediction(feats).alias("yhat"))


def score_current_parcels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the final model, load it back and score every current parcel; the
    predictions are written as a table."""
    model, _features = fit_final_model(split_rows(spark, tables_dir))
    model_path = new_table_path(spark, "valuation_model")
    save_model(spark, model, model_path)
    loaded = load_model(spark, model_path)
    return materialize(score_parcels(current_measures(spark, tables_dir), loaded), "parcel_scores")
