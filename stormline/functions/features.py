"""Derived model features: ratios, a price spread and the season of the month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormline.functions.cleaning import finite_or_null


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; NULL for a NULL input, a zero divisor or a non-finite result."""
    return finite_or_null(F.try_divide(numerator, denominator))


def demand_per_1k_cust(demand_loss_mw: Column, total_customers: Column) -> Column:
    return safe_ratio(demand_loss_mw, F.try_divide(total_customers, F.lit(1000.0)))


def res_sales_share(res_sales: Column, total_sales: Column) -> Column:
    return safe_ratio(res_sales, total_sales)


def price_spread_res_ind(res_price: Column, ind_price: Column) -> Column:
    return finite_or_null(res_price - ind_price)


def urban_rural_density_ratio(popden_urban: Column, popden_rural: Column) -> Column:
    return safe_ratio(popden_urban, popden_rural)


# Season of each normalized month text: calendar quarters, so 0-3 is winter
# and December is fall.
SEASON_OF_MONTH = {
    "0": "winter",
    "1": "winter",
    "2": "winter",
    "3": "winter",
    "4": "spring",
    "5": "spring",
    "6": "spring",
    "7": "summer",
    "8": "summer",
    "9": "summer",
    "10": "fall",
    "11": "fall",
    "12": "fall",
}


def season(month_text: Column) -> Column:
    """Calendar quarter of a normalized month: [0, 3] winter, (3, 6] spring, (6, 9] summer, (9, 12] fall.

    Normalized months are integer text, so a lookup on the text is exact and
    reads the month once; anything else gives NULL.
    """
    lookup = F.create_map(*[F.lit(x) for kv in SEASON_OF_MONTH.items() for x in kv])
    return F.try_element_at(lookup, month_text)


def derived_columns(prefix: str = "") -> dict[str, Column]:
    """The four derived numeric features and the season, keyed by output name."""

    def col(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "demand_per_1k_cust": demand_per_1k_cust(col("demand_loss_mw"), col("total_customers")),
        "res_sales_share": res_sales_share(col("res_sales"), col("total_sales")),
        "price_spread_res_ind": price_spread_res_ind(col("res_price"), col("ind_price")),
        "urban_rural_density_ratio": urban_rural_density_ratio(col("popden_urban"), col("popden_rural")),
        "season": season(col("month")),
    }
