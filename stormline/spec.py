"""Column roles of the outage event schema and the fixed constants of the jobs.

The lists below are the dataset's agreement with the model: which columns are
numeric inputs, which are categorical, which are outcomes, and in what order
they enter the model matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

# Outcome columns; never used as model features.
OUTCOMES = ("customers_affected", "outage_duration")

# Raw numeric inputs of the model, in matrix order.
BASE_NUMERIC = (
    "anomaly_level",
    "demand_loss_mw",
    "res_price",
    "com_price",
    "ind_price",
    "total_price",
    "total_sales",
    "total_customers",
    "pc_realgsp_state",
    "pc_realgsp_rel",
    "pc_realgsp_change",
    "util_realgsp",
    "util_contri",
    "population",
    "poppct_urban",
    "popden_urban",
    "popden_rural",
    "areapct_urban",
    "pct_land",
    "pct_water_tot",
)

# Derived numeric features, appended after the raw ones.
DERIVED_NUMERIC = (
    "demand_per_1k_cust",
    "res_sales_share",
    "price_spread_res_ind",
    "urban_rural_density_ratio",
)

NUMERIC_FEATURES = BASE_NUMERIC + DERIVED_NUMERIC

# Categorical features, in matrix order (season is derived from month).
CATEGORICAL_FEATURES = (
    "climate_region",
    "climate_category",
    "cause_category",
    "nerc_region",
    "month",
    "season",
)

TRACKED_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Free-text columns of an export file (kept as text, never coerced).
TEXT_COLUMNS = ("postal_code", "nerc_region", "climate_region", "climate_category", "cause_category")

# Fill value for a missing category.
MISSING_LEVEL = "MISSING"

# Quantile that marks an outcome as high impact.
IMPACT_QUANTILE = 0.75

# Fixed limits of the absolute label: customers affected and duration in minutes.
ABSOLUTE_CUSTOMERS_LIMIT = 100_000.0
ABSOLUTE_DURATION_LIMIT = 1_440.0

# Risk tiers: lower bound of the probability for each tier, highest first.
RISK_TIERS = (("CRITICAL", 0.75), ("HIGH", 0.50), ("MODERATE", 0.25))
LOW_TIER = "LOW"

# Socioeconomic proxy features audited for their share of attribution.
PROXY_FEATURES = (
    "poppct_urban",
    "pc_realgsp_state",
    "res_price",
    "com_price",
    "ind_price",
    "total_price",
    "price_spread_res_ind",
)

# Request fields and their types. Numeric fields take a JSON number or a plain
# decimal string; text fields take a JSON string; MONTH takes an integral value.
REQUEST_NUMERIC_FIELDS = tuple(c.upper() for c in BASE_NUMERIC) + ("RES_SALES",)
REQUEST_TEXT_FIELDS = ("CLIMATE_REGION", "CLIMATE_CATEGORY", "CAUSE_CATEGORY", "NERC_REGION")
REQUEST_MONTH_FIELD = "MONTH"

# Range rules of request fields.
NON_NEGATIVE_FIELDS = (
    "DEMAND_LOSS_MW",
    "RES_PRICE",
    "COM_PRICE",
    "IND_PRICE",
    "TOTAL_PRICE",
    "TOTAL_SALES",
    "TOTAL_CUSTOMERS",
    "POPULATION",
    "POPDEN_URBAN",
    "POPDEN_RURAL",
    "RES_SALES",
)
PERCENT_FIELDS = ("POPPCT_URBAN", "AREAPCT_URBAN", "PCT_LAND", "PCT_WATER_TOT")

# Tokens an export cell may hold for "no value".
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "None")

# Export header names that identify a header line (trimmed field text).
HEADER_PROBE = ("YEAR", "MONTH", "CUSTOMERS.AFFECTED")

# Lines of preamble before the header when line 1 is not a header.
PREAMBLE_LINES = 5


@dataclass(frozen=True)
class FeatureSpec:
    """The model's feature layout; the outage schema is the default."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    outcomes: tuple[str, ...] = OUTCOMES
    label: str = "high_impact"

    @property
    def tracked(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


DEFAULT_SPEC = FeatureSpec()
