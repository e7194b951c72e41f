"""Ordered rules that label an area with a continent.

The survey reports areas by world region, and some regions straddle continents.
The rules below are tried in order and the first that holds gives the label.
They are case-sensitive and test the values as given, so a lower-case region
matches no region rule; ``contains`` makes trailing spaces harmless.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrank.operators.rules import first_match

# Areas labelled Oceania whatever their region.
OCEANIA_AREAS = ("Australia", "New Zealand")

# Areas of the "Middle East and North Africa" region that stay in Africa.
# "Lybia" is spelt as in the rule list the labels were defined with, so an
# area named "Libya" is not on the list and is labelled Asia.
NORTH_AFRICA_AREAS = ("Lybia", "Morocco", "Algeria", "Tunisia", "Palestinian Territories", "Egypt")

# Region substring and the continent it gives, tried in this order after the
# two area-list rules.
REGION_RULES = (
    ("Africa", "Africa"),
    ("America", "America"),
    ("Asia", "Asia"),
    ("Europe", "Europe"),
    ("Commonwealth", "Unknown"),
)

# Label when no rule holds, including a null region.
UNCLASSIFIED = "Not classified"


def continent_rules(
    country: Column,
    region: Column,
    oceania: tuple[str, ...] = OCEANIA_AREAS,
    north_africa: tuple[str, ...] = NORTH_AFRICA_AREAS,
    region_rules: tuple[tuple[str, str], ...] = REGION_RULES,
) -> list[tuple[Column, str]]:
    """The continent rules as ordered (condition, label) pairs.

    A null region or country never raises: ``contains`` on null is null, which
    counts as not holding, and the list test on a null country is coalesced to
    "not in the list".
    """
    rules = [
        (F.coalesce(country.isin(*oceania), F.lit(False)), "Oceania"),
        (region.contains("Middle East") & ~F.coalesce(country.isin(*north_africa), F.lit(False)), "Asia"),
    ]
    rules += [(region.contains(needle), continent) for needle, continent in region_rules]
    return rules


def continent_of(
    country: Column | str,
    region: Column | str,
    oceania: tuple[str, ...] = OCEANIA_AREAS,
    north_africa: tuple[str, ...] = NORTH_AFRICA_AREAS,
    region_rules: tuple[tuple[str, str], ...] = REGION_RULES,
    default: str = UNCLASSIFIED,
) -> Column:
    """Continent label of an area as one native ``CASE WHEN`` expression."""
    country = F.col(country) if isinstance(country, str) else country
    region = F.col(region) if isinstance(region, str) else region
    return first_match(continent_rules(country, region, oceania, north_africa, region_rules), default)
