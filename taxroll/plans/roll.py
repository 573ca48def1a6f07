"""Jobs over the raw roll: profiles, rule checks with quarantine, current records per parcel,
sale counts per parcel and side-by-side alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import presets
from taxroll.functions.columns import is_blank, is_missing, label_by_substring
from taxroll.operators.current import latest_per_key
from taxroll.operators.expand import repeat_rows
from taxroll.operators.joins import join_small
from taxroll.operators.profile import (
    approx_distinct_counts,
    describe_numeric,
    distinct_counts,
    profile_table,
    value_counts,
)
from taxroll.operators.validation import passing, quarantine, rule_counts, tag_failures
from taxroll.session import materialize, report_path, write_table
from taxroll.sources.tables import read_land_use_types, read_parcels, read_transfers

CURRENT_COLUMNS = (
    "id", "parcelid", "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "fips",
    "propertylandusetypeid", "yearbuilt", "taxvaluedollarcnt", "assessmentyear", "taxamount",
)
CURRENT_ORDER = ("assessmentyear", "id")
VALUE_COUNT_COLUMNS = (
    "bedroomcnt", "bathroomcnt", "fips", "propertylandusetypeid", "propertycountylandusecode",
    "propertyzoningdesc",
)
PARCEL_RULES = (
    "id_repeated", "fips_unknown", "land_use_unknown", "value_missing", "value_not_positive",
    "tax_missing", "area_missing", "zoning_blank",
)
TRANSFER_RULES = (
    "date_missing", "parcel_unknown", "repeated_row", "id_conflict", "recorded_before_sale",
    "late",
)
LATE_AFTER_DAYS = 60
_DAY_MICROS = 86_400_000_000


def profile_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and, per column, type, non-null and null counts of the parcel export."""
    return profile_table(read_parcels(spark, tables_dir))


def distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the parcel export."""
    return distinct_counts(read_parcels(spark, tables_dir))


def approx_distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-null values per column of the parcel export (within 5%)."""
    return approx_distinct_counts(read_parcels(spark, tables_dir), relative_sd=0.01)


def value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each value of the room, county, land-use and zoning columns."""
    return value_counts(read_parcels(spark, tables_dir), VALUE_COUNT_COLUMNS)


def current_parcels_of(parcels: DataFrame) -> DataFrame:
    """One record per parcel: the newest assessment year, then the greatest id."""
    return latest_per_key(parcels, "parcelid", CURRENT_ORDER)


def current_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_parcels_of(read_parcels(spark, tables_dir))


def dedupe_parcels_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every parcel, written as a table with all parcel columns."""
    table = materialize(current_parcels(spark, tables_dir), "current_parcels")
    return table.select(*CURRENT_COLUMNS)


def parcel_sale_counts_of(transfers: DataFrame) -> DataFrame:
    """Per parcel: all sale rows, distinct sale ids, first and last non-null sale date.

    Distinct ids are found with a two-level aggregate (per parcel and id, then per parcel), so
    the bulk-sold parcel is reduced map-side at both levels."""
    per_id = transfers.groupBy("parcelid", "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("transactiondate").alias("_first"),
        F.max("transactiondate").alias("_last"))
    return per_id.groupBy("parcelid").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("sales"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"))


def parcel_sale_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded sales and sale-date range per parcel."""
    return parcel_sale_counts_of(read_transfers(spark, tables_dir))


def align_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tax value and number of sales side by side for every parcel found in either."""
    parcels = read_parcels(spark, tables_dir).select("parcelid", *CURRENT_ORDER, "taxvaluedollarcnt")
    values = current_parcels_of(parcels).select("parcelid", "taxvaluedollarcnt")
    sales = parcel_sale_counts_job(spark, tables_dir).select("parcelid", "sales")
    return values.join(sales, "parcelid", "full").select("parcelid", "taxvaluedollarcnt", "sales")


def parcel_rules(parcels: DataFrame, land_use_types: DataFrame) -> DataFrame:
    """Tag every parcels row with the names of the rules it fails."""
    repeated = parcels.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1).select("id", F.lit(True).alias("_id_repeated"))
    known = land_use_types.select("propertylandusetypeid", F.lit(True).alias("_known_use")).distinct()
    rows = join_small(parcels, repeated, "id", "left")
    rows = join_small(rows, known, "propertylandusetypeid", "left").select(
        *parcels.columns, "_id_repeated", "_known_use")
    fips_known = F.coalesce(F.col("fips").isin(*presets.KNOWN_FIPS), F.lit(False))
    rules = [
        ("id_repeated", F.coalesce(F.col("_id_repeated"), F.lit(False))),
        ("fips_unknown", ~fips_known),
        ("land_use_unknown", F.col("propertylandusetypeid").isNull() | F.col("_known_use").isNull()),
        ("value_missing", is_missing("taxvaluedollarcnt")),
        ("value_not_positive", ~is_missing("taxvaluedollarcnt") & (F.col("taxvaluedollarcnt") <= 0)),
        ("tax_missing", is_missing("taxamount")),
        ("area_missing", is_missing("calculatedfinishedsquarefeet")
         | (F.col("calculatedfinishedsquarefeet") <= 0)),
        ("zoning_blank", F.col("propertyzoningdesc").isNotNull() & is_blank("propertyzoningdesc")),
    ]
    return tag_failures(rows, rules).drop("_id_repeated", "_known_use")


def validate_parcels_job(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Failures per rule of the parcel export. In ``reports``, failing rows go to the table ``parcel_quarantine``
    with the rules they fail, and the other rows to ``parcels_passed``."""
    parcels = read_parcels(spark, tables_dir)
    tagged = materialize(parcel_rules(parcels, read_land_use_types(spark, tables_dir)),
                         "parcel_checks")
    write_table(quarantine(tagged), report_path(spark, reports, "parcel_quarantine"))
    write_table(passing(tagged), report_path(spark, reports, "parcels_passed"))
    return rule_counts(tagged, PARCEL_RULES)


def _utc_date(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def transfer_rules(transfers: DataFrame, parcels: DataFrame) -> DataFrame:
    """Distinct transfer rows with their multiplicity ``_copies`` and ``failed_rules``, where
    ``repeated_row`` is left to the expansion (it applies to every copy after the first).

    Equal rows are collapsed first, map-side, so a row copied into a third of the feed costs
    one row per task; every other rule depends only on the row's content."""
    cols = transfers.columns
    # Written once: the id-conflict and unknown-parcel checks and the tagging all read it.
    distinct_rows = materialize(
        transfers.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")), "distinct_transfers")
    conflicts = distinct_rows.groupBy("id").agg(F.count(F.lit(1)).alias("_variants")).where(
        F.col("_variants") > 1).select("id", F.lit(True).alias("_conflict"))
    # Parcel ids of the feed missing from the roll: distinct ids on both sides first, so only
    # the (usually few) unknown ids are joined back to the rows.
    unknown = distinct_rows.select("parcelid").distinct().join(
        parcels.select("parcelid").distinct(), "parcelid", "left_anti"
    ).withColumn("_unknown", F.lit(True))
    rows = join_small(distinct_rows, conflicts, "id", "left")
    rows = join_small(rows, unknown, "parcelid", "left")
    day_start = F.unix_date(F.col("transactiondate")).cast("long") * F.lit(_DAY_MICROS)
    rules = [
        ("date_missing", F.col("transactiondate").isNull()),
        ("parcel_unknown", F.coalesce(F.col("_unknown"), F.lit(False))),
        ("id_conflict", F.coalesce(F.col("_conflict"), F.lit(False))),
        ("recorded_before_sale", _utc_date(F.col("recorded_at")) < F.col("transactiondate")),
        ("late", F.unix_micros(F.col("recorded_at"))
         > day_start + F.lit(LATE_AFTER_DAYS * _DAY_MICROS)),
    ]
    return tag_failures(rows, rules).select(*cols, "_copies", "failed_rules")


def transfer_rule_counts(tagged: DataFrame) -> DataFrame:
    """Failures per rule from the distinct tagged rows weighted by their copies."""
    aggs = [F.sum("_copies").alias("_total")]
    for i, r in enumerate(TRANSFER_RULES):
        if r == "repeated_row":
            aggs.append(F.sum(F.col("_copies") - 1).alias(f"_f{i}"))
        else:
            aggs.append(F.sum(F.when(F.array_contains("failed_rules", r), F.col("_copies"))
                              .otherwise(F.lit(0))).alias(f"_f{i}"))
    counted = tagged.agg(*aggs)
    entries = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(f"_f{i}"), F.lit(0)).cast("long").alias("failed"),
                        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total"))
               for i, r in enumerate(TRANSFER_RULES)]
    return counted.select(F.inline(F.array(*entries)))


def expand_transfer_rows(tagged: DataFrame) -> DataFrame:
    """Back to one row per transfer row: the first copy with its content rules, the other
    copies also tagged ``repeated_row``."""
    cols = [c for c in tagged.columns if c not in ("_copies", "failed_rules")]
    first = tagged.select(*cols, "failed_rules")
    extra = tagged.where(F.col("_copies") > 1).select(
        *cols, F.array_union("failed_rules", F.array(F.lit("repeated_row"))).alias("failed_rules"),
        (F.col("_copies") - 1).alias("_copies"))
    return first.unionByName(repeat_rows(extra, "_copies", "id"))


def validate_transfers_job(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Failures per rule of the sale feed. In ``reports``, rows failing a rule other than lateness go to the table
    ``transfer_quarantine`` with their rules; late rows are valid and join the clean rows in ``transfers_passed``."""
    tagged = materialize(transfer_rules(read_transfers(spark, tables_dir),
                                        read_parcels(spark, tables_dir)), "transfer_checks")
    rows = expand_transfer_rows(tagged)
    write_table(quarantine(rows, exempt=["late"]), report_path(spark, reports, "transfer_quarantine"))
    write_table(passing(rows, exempt=["late"]), report_path(spark, reports, "transfers_passed"))
    return transfer_rule_counts(tagged)


def assessment_change(parcels: DataFrame, earlier: float = 2015.0, later: float = 2016.0) -> DataFrame:
    """Percent change of the assessed value between the ``earlier`` and ``later`` roll records
    of parcels delivered with both, per county: count, mean, sample std, min, linear quartiles
    and max of ``(later - earlier) / earlier * 100`` (parcels with a zero or missing value in
    either year are left out).

    Each year's value per parcel is its greatest-id record of that year, found with ``max_by``
    aggregates merged map-side, so a parcel repeated many times costs one row per task."""
    value = F.when(~is_missing("taxvaluedollarcnt"), F.col("taxvaluedollarcnt"))
    per_parcel = parcels.groupBy("parcelid").agg(
        F.max_by(F.when(F.col("assessmentyear") == earlier, value),
                 F.when(F.col("assessmentyear") == earlier, F.col("id"))).alias("_before"),
        F.max_by(F.when(F.col("assessmentyear") == later, value),
                 F.when(F.col("assessmentyear") == later, F.col("id"))).alias("_after"),
        F.max_by(F.col("fips"), F.struct("assessmentyear", "id")).alias("fips"),
    )
    change = per_parcel.select(
        label_by_substring(F.col("fips").cast("string"), presets.COUNTY_SUBSTRING_RULES).alias("county"),
        (F.try_divide(F.col("_after") - F.col("_before"), F.col("_before")) * F.lit(100.0)).alias("change"),
    ).where(F.col("county").isNotNull() & F.col("change").isNotNull())
    return describe_numeric(change, ["change"], by=["county"]).drop("column")


def assessment_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much did assessed values change between the 2015 and 2016 roll, per county?"""
    return assessment_change(read_parcels(spark, tables_dir))
