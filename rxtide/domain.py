"""Domain constants and reference data: seasons, provinces, catchment areas and drug classes."""

from typing import NamedTuple

# Calendar months of each season, ordered by season code.
SEASON_MONTHS = {
    "Itumba": (3, 4, 5),
    "Icyi": (6, 7, 8),
    "Umuhindo": (9, 10, 11),
    "Urugaryi": (12, 1, 2),
}
SEASONS = tuple(SEASON_MONTHS)
SEASON_CODES = {season: code for code, season in enumerate(SEASONS, start=1)}
DEFAULT_SEASON = "Itumba"

# Season descriptions displayed in reports.
SEASON_PERIODS = {
    "Itumba": "March to May",
    "Icyi": "June to August",
    "Umuhindo": "September to November",
    "Urugaryi": "December to February",
}
SEASON_RISKS = {
    "Itumba": "Long rains: fever and airway complaints run high",
    "Icyi": "Long dry spell: the quietest months for illness",
    "Umuhindo": "Short rains: fever and airway complaints peak",
    "Urugaryi": "Short dry spell: year-end stress and poor sleep",
}

# Provinces served, and ordinal encodings for an outlet's catchment area.
PROVINCES = ("Kigali", "Northern", "Southern", "Eastern", "Western")
CAPITAL_PROVINCE = "Kigali"
DENSITY_CODES = {"low": 1, "medium": 2, "high": 3}
INCOME_CODES = {"low": 1, "medium": 2, "higher": 3, "high": 4}
DEFAULT_LEVEL = "medium"
LOWER_INCOME_LEVELS = ("low", "medium")
UPPER_INCOME_LEVELS = ("higher", "high")

# Defaults for missing values.
UNKNOWN = "Unknown"
NO_DELAY = "None"
DEFAULT_PRICE = 30.0
DEFAULT_RATING = 5.0


class DrugClass(NamedTuple):
    """A drug category and its seasonal demand multipliers, in ``SEASONS`` order."""

    category: str
    multipliers: tuple[float, float, float, float]


class SeasonalityProfile(NamedTuple):
    """Drug classes keyed by ATC code, with a fallback for unmapped codes."""

    classes: dict[str, DrugClass]
    fallback: DrugClass


# Categories and seasonal multipliers used for model training and restock alerts.
TRAINING_PROFILE = SeasonalityProfile(
    classes={
        "M01AB": DrugClass("Anti-inflammatory", (1.0, 1.0, 1.0, 1.0)),
        "M01AE": DrugClass("Propionic_derivatives", (1.3, 0.8, 1.4, 1.1)),
        "N02BA": DrugClass("Salicylic_derivatives", (1.3, 0.8, 1.4, 1.1)),
        "N02BE": DrugClass("Paracetamol_group", (1.3, 0.8, 1.4, 1.1)),
        "N02BB": DrugClass("Paracetamol_group", (1.3, 0.8, 1.4, 1.1)),
        "N05B": DrugClass("Anxiolytics", (1.0, 1.0, 1.0, 1.2)),
        "N05C": DrugClass("Sleep_medications", (1.0, 1.0, 1.0, 1.2)),
        "R03": DrugClass("Respiratory_drugs", (1.5, 0.7, 1.6, 1.1)),
        "R06": DrugClass("Antihistamines", (1.5, 0.7, 1.6, 1.1)),
    },
    fallback=DrugClass("Other", (1.0, 1.0, 1.0, 1.0)),
)

# Categories and seasonal multipliers used to serve prediction requests.
SERVING_PROFILE = SeasonalityProfile(
    classes={
        "M01AB": DrugClass("Anti_Inflammatory", (1.1, 0.9, 1.2, 1.0)),
        "M01AE": DrugClass("Propionic_Acid", (1.1, 0.9, 1.2, 1.0)),
        "N02BA": DrugClass("Salicylic_Acid", (1.1, 0.9, 1.2, 1.0)),
        "N02BE": DrugClass("Paracetamol_Group", (1.3, 0.8, 1.4, 1.1)),
        "N02BB": DrugClass("Paracetamol_Group", (1.3, 0.8, 1.4, 1.1)),
        "N05B": DrugClass("Anxiolytics", (1.0, 1.0, 1.0, 1.2)),
        "N05C": DrugClass("Sleep_Medications", (1.0, 1.0, 1.0, 1.2)),
        "R03": DrugClass("Respiratory_Drugs", (1.5, 0.7, 1.6, 1.1)),
        "R06": DrugClass("Antihistamines", (1.5, 0.7, 1.6, 1.1)),
    },
    fallback=DrugClass("General", (1.0, 1.0, 1.0, 1.0)),
)
ATC_CODES = tuple(TRAINING_PROFILE.classes)

# Allowed values for each categorical column.
CATEGORY_DOMAINS = {
    "season": SEASONS,
    "province": PROVINCES,
    "atc_code": (*ATC_CODES, UNKNOWN),
    "population_density": tuple(DENSITY_CODES),
    "income_level": tuple(INCOME_CODES),
}
