"""Column expressions for seasons, drug categories and seasonal demand multipliers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxtide.domain import (
    DEFAULT_SEASON,
    SEASON_CODES,
    SEASON_MONTHS,
    SEASONS,
    SeasonalityProfile,
)
from rxtide.functions.core import (
    ColumnLike,
    clamp,
    constant,
    fill_null,
    record,
    translate,
)

SEASON_BY_MONTH = [
    season
    for month in range(1, 13)
    for season in SEASONS
    if month in SEASON_MONTHS[season]
]
# (Offset from March 1, length) in days for each of the three fixed-length seasons.
FIXED_SEASON_SPANS = ((0, 92), (92, 92), (184, 91))


def season_index(date_col: ColumnLike) -> Column:
    """Return the 0-based index of the date's season in ``SEASONS``."""
    return F.get(
        constant([SEASONS.index(season) for season in SEASON_BY_MONTH], "array<int>"),
        F.month(date_col) - 1,
    )


def season_from_date(date_col: ColumnLike) -> Column:
    """Return the season name for a date."""
    return F.get(constant(SEASON_BY_MONTH, "array<string>"), F.month(date_col) - 1)


def encode_season(season: ColumnLike) -> Column:
    """Encode a season as an integer from 1 to 4. Null and unknown values use the default season."""
    return translate(season, SEASON_CODES, "int", SEASON_CODES[DEFAULT_SEASON])


def drug_category(atc_code: ColumnLike, profile: SeasonalityProfile) -> Column:
    categories = {
        code: drug_class.category for code, drug_class in profile.classes.items()
    }
    return translate(atc_code, categories, "string", profile.fallback.category)


def season_multipliers(atc_code: ColumnLike, profile: SeasonalityProfile) -> Column:
    """Return the drug class's four multipliers, in ``SEASONS`` order."""
    multipliers = {
        code: drug_class.multipliers for code, drug_class in profile.classes.items()
    }
    return translate(
        atc_code,
        multipliers,
        "array<double>",
        constant(profile.fallback.multipliers, "array<double>"),
    )


def seasonal_multiplier(
    atc_code: ColumnLike, season: ColumnLike, profile: SeasonalityProfile
) -> Column:
    """Return the demand multiplier for a drug class and season, or 1 if either is unknown."""
    return fill_null(
        F.get(
            season_multipliers(atc_code, profile),
            translate(season, SEASON_CODES, "int") - 1,
        ),
        1.0,
    )


def days_per_season(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the days in each of ``SEASONS`` over an inclusive date range, without generating a date sequence."""
    counts = [
        after - before
        for before, after in zip(
            _count_season_days_before(start),
            _count_season_days_before(F.date_add(end, 1)),
        )
    ]
    return F.array(*counts, F.datediff(end, start) + 1 - sum(counts))


def primary_season(season_days: ColumnLike, start: ColumnLike) -> Column:
    """Return the season with the most days in a date range, breaking ties by first occurrence in the range."""
    candidates = [
        record(
            days=-F.get(season_days, index),
            wait=F.pmod(index - season_index(start), len(SEASONS)),
            season=season,
        )
        for index, season in enumerate(SEASONS)
    ]
    return F.least(*candidates)["season"]


def _count_season_days_before(date_col: ColumnLike) -> list[Column]:
    """Return the cumulative number of days in each fixed-length season before ``date_col``."""
    year = F.year(date_col) - (F.month(date_col) < 3).cast("int")
    day_offset = F.datediff(date_col, F.make_date(year, F.lit(3), F.lit(1)))
    return [
        year * length + clamp(day_offset - season_start, 0, length)
        for season_start, length in FIXED_SEASON_SPANS
    ]
