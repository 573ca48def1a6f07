"""What drives tax value, and how far the valuation model can be trusted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.functions.columns import flag, nan_to_null
from taxroll.operators.features import fit_levels, fit_min_max, load_levels, one_hot, save_levels
from taxroll.operators.inference import distribution_shift, welch_anova
from taxroll.operators.models import least_squares, moment_statistics
from taxroll.operators.profile import long_measures
from taxroll.operators.selection import TIE_TOLERANCE, ranked_features
from taxroll.plans.comparables import comparable_valuation, current_homes
from taxroll.plans.imputation import impute_properties
from taxroll.plans.properties import assign_split, load_roll, prepare_properties, split_rows, train_rows
from taxroll.plans.roll import current_parcels_of
from taxroll.plans.valuation import current_measures, fit_final_model, model_features, scorable
from taxroll.session import materialize, new_table_path
from taxroll.sources.tables import read_parcels

VALUE_BAND = 100_000
ROLL_MEASURES = {
    "bedroomcnt": "num_bedroom",
    "bathroomcnt": "num_bathroom",
    "calculatedfinishedsquarefeet": "finished_sqft",
    "yearbuilt": "build_year",
}


def prediction_errors(rows: DataFrame, predictions: Mapping[str, Column], name: str) -> DataFrame:
    """Root mean squared error of each named prediction on train and validate, in one pass."""
    labels = list(predictions)
    errors = rows.where(F.col("split").isin("train", "validate")).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sqrt(F.avg((predictions[k] - F.col(presets.LABEL)) ** 2)).alias(f"_{i}") for i, k in enumerate(labels)])
    return errors.select("split", "n", F.inline(F.array(
        *[F.struct(F.lit(k).alias(name), F.col(f"_{i}").alias("rmse")) for i, k in enumerate(labels)])))


def error_by_segment(rows: DataFrame, prediction: Column) -> DataFrame:
    """Bias, error and share of the squared error per split and level of county, value band, build
    decade and bedrooms. Rows without a county are left out of that segment alone."""
    error = prediction - F.col(presets.LABEL)
    segments = {
        "county": F.col("county"),
        "value_band": (F.floor(F.col(presets.LABEL) / VALUE_BAND) * VALUE_BAND).cast("double").cast("string"),
        "build_decade": (F.floor(F.col("build_year") / 10) * 10).cast("double").cast("string"),
        "num_bedroom": F.col("num_bedroom").cast("string"),
    }
    long = rows.select("split", error.alias("error"), F.inline(F.array(
        *[F.struct(F.lit(k).alias("segment"), v.alias("level")) for k, v in segments.items()])))
    levels = long.where(F.col("level").isNotNull()).groupBy("split", "segment", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error").alias("bias"), F.sum(F.col("error") ** 2).alias("sse"))
    # The window holds one row per level.
    total = F.sum("sse").over(Window.partitionBy("split", "segment"))
    return levels.select("split", "segment", "level", "n", "bias", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                         F.try_divide(F.col("sse"), total).alias("error_share"))


def model_error_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does the final valuation model go wrong?"""
    rows = split_rows(spark, tables_dir)
    model, _features = fit_final_model(rows)
    return error_by_segment(rows, model.prediction())


def feature_count_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How does the model's error fall as candidate features are added, best first?"""
    rows = split_rows(spark, tables_dir)
    features = model_features(rows, fit_min_max(rows.where(F.col("split") == "train"), presets.SCALED_MEASURES))
    stats = moment_statistics(features.where(F.col("split") == "train"), presets.CANDIDATE_FEATURES, presets.LABEL)
    order = ranked_features(stats, presets.CANDIDATE_FEATURES, presets.LABEL)
    predictions = {added: least_squares(stats, order[: k + 1], presets.LABEL).prediction() for k, added in enumerate(order)}
    k = F.array_position(F.array(*[F.lit(f) for f in order]), F.col("added")).cast("int")
    return prediction_errors(features, predictions, "added").select(k.alias("k"), "split", "added", "n", "rmse")


def amenity_model_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do pools and garages improve the valuation model?

    Both come from the current record of a property's parcel; a missing one counts as none."""
    current = current_parcels_of(read_parcels(spark, tables_dir).select(
        "id", "parcelid", "assessmentyear", "poolcnt", "garagecarcnt"))
    amenities = current.select("parcelid", flag(nan_to_null("poolcnt") > 0).alias("pool"),
                               F.coalesce(nan_to_null("garagecarcnt"), F.lit(0.0)).alias("garages"))
    rows = split_rows(spark, tables_dir)
    features = model_features(rows, fit_min_max(rows.where(F.col("split") == "train"), presets.SCALED_MEASURES))
    table = materialize(features.join(amenities, "parcelid", "left").fillna(0, ["pool", "garages"]), "amenities")
    base = presets.MODEL_FEATURES
    sets = {"base": base, "pool": (*base, "pool"), "garages": (*base, "garages"), "both": (*base, "pool", "garages")}
    stats = moment_statistics(table.where(F.col("split") == "train"), sets["both"], presets.LABEL)
    predictions = {k: least_squares(stats, v, presets.LABEL).prediction() for k, v in sets.items()}
    return prediction_errors(table, predictions, "features").select("features", "split", "n", "rmse")


def neighbour_model_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the assessed values of neighbouring homes improve the valuation model?

    Properties without comparable neighbours are left out of every model."""
    estimates = comparable_valuation(current_homes(read_parcels(spark, tables_dir))).where(
        F.col("estimate").isNotNull()).select("parcelid", "estimate")
    rows = split_rows(spark, tables_dir).join(estimates, "parcelid")
    rows = materialize(rows, "properties_with_estimates")
    scaling = fit_min_max(rows.where(F.col("split") == "train"), [*presets.SCALED_MEASURES, "estimate"])
    table = model_features(rows, scaling, ["estimate"]).withColumn("scaled_estimate", scaling.expression("estimate"))
    features = presets.MODEL_FEATURES
    stats = moment_statistics(table.where(F.col("split") == "train"), [*features, "scaled_estimate"], presets.LABEL)
    return prediction_errors(table, {
        "regression": least_squares(stats, features, presets.LABEL).prediction(),
        "neighbours": F.col("estimate"),
        "both": least_squares(stats, [*features, "scaled_estimate"], presets.LABEL).prediction(),
    }, "model").select("model", "split", "n", "rmse")


def imputation_model_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does filling gaps, instead of dropping incomplete properties, improve the model?

    Both models are scored on the complete properties."""
    complete = split_rows(spark, tables_dir)
    filled = assign_split(prepare_properties(impute_properties(load_roll(spark, tables_dir))).rows)
    tables = {"complete": complete, "filled": filled}
    predictions = {k: fit_final_model(rows)[0].prediction() for k, rows in tables.items()}
    sizes = {k: rows.where(F.col("split") == "train").count() for k, rows in tables.items()}
    train_size = F.when(F.col("training") == "filled", sizes["filled"]).otherwise(sizes["complete"]).cast("long")
    return prediction_errors(complete, predictions, "training").select(
        "training", "split", train_size.alias("train_rows"), "n", "rmse")


def scoring_population_shift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the properties the model was trained on resemble the parcels it is applied to?"""
    roll = scorable(current_measures(spark, tables_dir)).withColumnsRenamed(ROLL_MEASURES)
    shift = distribution_shift(train_rows(spark, tables_dir), roll, list(ROLL_MEASURES.values()))
    return shift.select(
        F.col("measure").alias("column"), F.col("n_first").alias("n_train"), F.col("n_second").alias("n_roll"),
        F.col("mean_first").alias("mean_train"), F.col("mean_second").alias("mean_roll"), "ks", "outside")


def county_value_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does mean tax value differ between counties?"""
    return welch_anova(train_rows(spark, tables_dir), presets.LABEL, "county")


def cut_search(rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """For each value at which a column can be cut in two, the share of the label's variation that
    the two bins explain; ``best`` marks the column's best cut, the smallest among equals.

    Rows are first summed per distinct value, so the windows see a column's distinct values only:
    use it on counts, not on continuous measures."""
    centre, variation = rows.agg(F.avg(label), F.count(label) * F.var_pop(label)).first()
    values = long_measures(rows, columns, [label]).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(label) - F.lit(centre)).alias("sum"))
    everything = Window.partitionBy("column")
    below = everything.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    cuts = values.select(
        "column", F.col("value").alias("cut"), F.sum("rows").over(below).alias("n_low"), F.sum("sum").over(below).alias("low"),
        F.sum("rows").over(everything).alias("all_rows"), F.sum("sum").over(everything).alias("all"),
    ).where(F.col("n_low").isNotNull())
    cuts = cuts.withColumns({"n_high": F.col("all_rows") - F.col("n_low"), "high": F.col("all") - F.col("low")})
    between = F.col("low") ** 2 / F.col("n_low") + F.col("high") ** 2 / F.col("n_high")
    cuts = cuts.withColumn("explained", F.try_divide(between, F.lit(variation)))
    near_best = F.col("explained") >= F.max("explained").over(everything) * (1 - TIE_TOLERANCE)
    best = F.col("cut") == F.min(F.when(F.col("near_best"), F.col("cut"))).over(everything)
    return cuts.withColumn("near_best", near_best).select(
        "column", "cut", "n_low", "n_high", (F.lit(centre) + F.col("low") / F.col("n_low")).alias("mean_low"),
        (F.lit(centre) + F.col("high") / F.col("n_high")).alias("mean_high"), "explained",
        F.coalesce(best, F.lit(False)).alias("best"))


def room_cut_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where should bedroom and bathroom counts be cut in two to explain tax value best?"""
    return cut_search(train_rows(spark, tables_dir), ["num_bedroom", "num_bathroom"], presets.LABEL)


def one_hot_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County indicators of every split, with levels learned from training rows and stored."""
    rows = split_rows(spark, tables_dir)
    path = new_table_path(spark, "county_levels")
    save_levels(spark, fit_levels(rows.where(F.col("split") == "train"), "county"), path)
    levels = load_levels(spark, path)
    return rows.select("parcelid", "split", "county",
                       F.array(*[F.lit(v) for v in levels]).cast("array<string>").alias("levels"),
                       one_hot("county", levels).alias("indicators"))
