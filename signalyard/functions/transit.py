"""Column functions of the transit board: slugs, line names and colours, train and
weather labels, day classes and expected entries. All are built-in expressions, so
they run inside generated code on batch and streaming frames alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.times import weekday

LINES = ["red", "blue", "green"]

# Display colour of each line on the board; any other line shows white.
LINE_COLORS = {"blue": "#1E90FF", "red": "#DC143C", "green": "#32CD32"}
OTHER_LINE_COLOR = "0xFFFFFF"

# Train status codes and their labels; a missing code reads as out of service.
TRAIN_STATUS_LABELS = ["out of service", "in service", "broken down"]
BROKEN_DOWN = 2

# Label shown for a platform without a train.
EMPTY_PLATFORM = "---"

# Seasons by month with their baseline temperatures (°F). By default December is
# not in the winter set; the sets are parameters.
WINTER_MONTHS = (1, 2, 3, 10, 11)
SUMMER_MONTHS = (6, 7, 8)
WINTER_BASELINE = 40.0
SUMMER_BASELINE = 85.0
OTHER_BASELINE = 70.0

# Weather shown until any reading arrives.
DEFAULT_TEMPERATURE = 70.0
DEFAULT_STATUS = "sunny"


def station_slug(name: Column) -> Column:
    """Topic-safe slug of a station name: lower case, '/' as '_and_', spaces and
    '-' as '_', apostrophes removed; nothing else changes."""
    lowered = F.lower(name)
    spelled = F.replace(lowered, F.lit("/"), F.lit("_and_"))
    underscored = F.translate(spelled, " -", "__")
    return F.replace(underscored, F.lit("'"), F.lit(""))


def line_from_flags(red: Column, blue: Column, green: Column | None = None,
                    strict: bool = False) -> Column:
    """Line of a stop: red if flagged, else blue if flagged, else green.

    By default the green flag is not read, so unflagged stops become green; with
    ``strict`` a stop is green only when flagged green and otherwise null."""
    chain = F.when(red, F.lit("red")).when(blue, F.lit("blue"))
    if strict:
        return chain.when(green, F.lit("green"))
    return chain.otherwise(F.lit("green"))


def line_color_code(line: Column) -> Column:
    chain = None
    for name, code in LINE_COLORS.items():
        chain = (F.when if chain is None else chain.when)(line == F.lit(name), F.lit(code))
    return chain.otherwise(F.lit(OTHER_LINE_COLOR))


def train_status_label(code: Column) -> Column:
    """Label of a train status code; null for codes outside the list."""
    labels = F.array(*[F.lit(label) for label in TRAIN_STATUS_LABELS])
    index = F.coalesce(code, F.lit(0))
    return F.when((index >= 0) & (index < len(TRAIN_STATUS_LABELS)),
                  F.get(labels, index))


def is_broken_down(code: Column) -> Column:
    return F.coalesce(code == F.lit(BROKEN_DOWN), F.lit(False))


def train_id(line: Column, run_number: Column) -> Column:
    """Upper-case line initial, 'L', and the run number padded to at least three
    digits; longer numbers are kept whole (blue, 7 gives BL007)."""
    return F.when(run_number.isNotNull(), F.concat(
        F.upper(F.substring(line, 1, 1)), F.lit("L"), F.format_string("%03d", run_number)))


def empty_platform_label(train: Column) -> Column:
    return F.coalesce(train, F.lit(EMPTY_PLATFORM))


def normalized_direction(direction: Column) -> Column:
    """Platform side: 'a' stays a, any other value (or null) means b."""
    return F.when(direction == F.lit("a"), F.lit("a")).otherwise(F.lit("b"))


def temperature_label(temperature: Column) -> Column:
    """Temperature truncated toward zero."""
    return temperature.try_cast("int")


def status_label(status: Column) -> Column:
    """Weather status with '_' as spaces and each word capitalised."""
    return F.initcap(F.replace(status, F.lit("_"), F.lit(" ")))


def season(month: Column, winter: Sequence[int] = WINTER_MONTHS,
           summer: Sequence[int] = SUMMER_MONTHS) -> Column:
    return (F.when(month.isin(*winter), F.lit("winter"))
            .when(month.isin(*summer), F.lit("summer")).otherwise(F.lit("other")))


def season_baseline(month: Column, winter: Sequence[int] = WINTER_MONTHS,
                    summer: Sequence[int] = SUMMER_MONTHS) -> Column:
    return (F.when(month.isin(*winter), F.lit(WINTER_BASELINE))
            .when(month.isin(*summer), F.lit(SUMMER_BASELINE)).otherwise(F.lit(OTHER_BASELINE)))


def day_class(epoch_ms: Column) -> Column:
    """Day class as the ridership model applies it: its weekday test always holds,
    so every day counts as a weekday."""
    return F.when(epoch_ms.isNotNull(), F.lit("weekday"))


def calendar_class(epoch_ms: Column) -> Column:
    """Day class by the calendar: saturday, sunday or weekday (UTC)."""
    day = weekday(epoch_ms)
    return (F.when(day == 5, F.lit("saturday")).when(day == 6, F.lit("sunday"))
            .when(day.isNotNull(), F.lit("weekday")))


def entries_per_step(riders: Column, ratio: Column, divisor: Column) -> Column:
    """max(floor(riders × ratio / divisor), 0), multiplied first in doubles; null
    when riders or ratio is null (``greatest`` alone would skip the null)."""
    value = F.floor(riders.cast("double") * ratio / divisor)
    return F.when(value.isNotNull(), F.greatest(value, F.lit(0))).cast("long")


