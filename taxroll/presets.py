"""Names and constants of the property-valuation study.

This is the one module that knows the property columns. Operators elsewhere take column names
and constants as arguments; the jobs in ``taxroll.plans`` pass these.
"""

from __future__ import annotations

# Land-use type ids of single-unit dwellings kept by the property extract.
SINGLE_UNIT_LAND_USE = (260, 261, 262, 263, 264, 266, 273, 276, 279)

# Sales from May to August 2017, both ends included.
SALE_DATE_FROM = "2017-05-01"
SALE_DATE_TO = "2017-08-31"

# Columns of the property extract, in output order.
EXTRACT_COLUMNS = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "yearbuilt",
    "taxamount",
    "fips",
    "parcelid",
)

# Readable names given to the raw measure columns by the cleaning job.
RENAMES = {
    "bedroomcnt": "num_bedroom",
    "bathroomcnt": "num_bathroom",
    "calculatedfinishedsquarefeet": "finished_sqft",
    "taxvaluedollarcnt": "tax_value",
    "yearbuilt": "build_year",
    "taxamount": "tax_amount",
}

# State from the first character of the county code written as text.
STATE_PREFIX_RULES = (("6", "California"),)

# County from a substring of the county code written as text. Rules are applied in this order
# and a later match overrides an earlier one, so '059' wins over '037', which wins over '111'.
COUNTY_SUBSTRING_RULES = (
    ("111", "Ventura"),
    ("037", "Los Angeles"),
    ("059", "Orange"),
)

# Columns of the cleaned properties, in order.
CLEAN_COLUMNS = (
    "parcelid",
    "num_bedroom",
    "num_bathroom",
    "finished_sqft",
    "tax_value",
    "build_year",
    "tax_amount",
    "fips",
    "state",
    "county",
    "tax_rate",
)

# The numeric columns of the cleaned properties; also the order of the sequential outlier trim.
MEASURES = (
    "num_bedroom",
    "num_bathroom",
    "finished_sqft",
    "tax_value",
    "build_year",
    "tax_amount",
    "tax_rate",
)

LABEL = "tax_value"

# Repeatable split: seed, and the cut points of the hashed unit interval.
SPLIT_SEED = 123
SPLIT_TEST_BELOW = 0.2
SPLIT_VALIDATE_BELOW = 0.44

# Scaled measures and the candidate features of the valuation models, in order.
SCALED_MEASURES = ("finished_sqft", "build_year")
CANDIDATE_FEATURES = (
    "finished_sqft",
    "build_year",
    "county_los_angeles",
    "county_ventura",
    "three_bed_less",
    "four_bed_more",
    "twohalf_bath_less",
    "three_bath_more",
)
# County indicators; Orange is the dropped reference level.
COUNTY_INDICATORS = (("county_los_angeles", "Los Angeles"), ("county_ventura", "Ventura"))

# One flag of each complementary pair: spans the same model as both flags, at full rank.
MODEL_FEATURES = ("finished_sqft", "build_year", "three_bed_less", "twohalf_bath_less")

# Known county codes of the roll.
KNOWN_FIPS = (6037.0, 6059.0, 6111.0)

# Measures and categories of the delinquency exploration table.
DELINQUENCY_MEASURES = ("tax_value", "finished_sqft", "tax_rate")
DELINQUENCY_CATEGORIES = ("county", "pool")
