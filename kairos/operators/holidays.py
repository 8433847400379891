"""Holiday calendars and holiday features.

The NYSE calendar is generated from date rules for every year of a years table
(one row per year), entirely with built-in date functions.  Holiday features tag
each row of a fact table by a left join with a calendar aggregated to one row
per date, so a table never gains rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NYSE full-day holidays, in calendar order.
NEW_YEARS_DAY = "New Year's Day"
MLK_DAY = "Martin Luther King Jr. Day"
WASHINGTONS_BIRTHDAY = "Washington's Birthday"
GOOD_FRIDAY = "Good Friday"
MEMORIAL_DAY = "Memorial Day"
JUNETEENTH = "Juneteenth"
INDEPENDENCE_DAY = "Independence Day"
LABOR_DAY = "Labor Day"
THANKSGIVING_DAY = "Thanksgiving Day"
CHRISTMAS_DAY = "Christmas Day"

#: Names of the 0/1 columns that models take, by holiday.
FLAG_COLUMNS = {
    NEW_YEARS_DAY: "new_years_day",
    MLK_DAY: "mlk_day",
    WASHINGTONS_BIRTHDAY: "washingtons_birthday",
    GOOD_FRIDAY: "good_friday",
    MEMORIAL_DAY: "memorial_day",
    JUNETEENTH: "juneteenth",
    INDEPENDENCE_DAY: "independence_day",
    LABOR_DAY: "labor_day",
    THANKSGIVING_DAY: "thanksgiving_day",
    CHRISTMAS_DAY: "christmas_day",
}

MLK_FIRST_YEAR = 1998
JUNETEENTH_FIRST_YEAR = 2022


def _nth_weekday(year: Column, month: int, weekday: str, nth: int) -> Column:
    """The ``nth`` given weekday of a month (nth >= 1)."""
    before_first = F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1)
    return F.date_add(F.next_day(before_first, weekday), 7 * (nth - 1))


def _last_weekday(year: Column, month: int, last_day: int, weekday: str) -> Column:
    """The last given weekday of a month ending on ``last_day``."""
    return F.date_sub(F.next_day(F.make_date(year, F.lit(month), F.lit(last_day)), weekday), 7)


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday (the anonymous Gregorian algorithm, integer arithmetic)."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100).cast("int")
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4).cast("int")
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4).cast("int")
    k = F.pmod(c, F.lit(4))
    l = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l) / 451).cast("int")
    month = F.floor((h + l - 7 * m + 114) / 31).cast("int")
    day = F.pmod(h + l - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month, day)


def _observed(d: Column, saturday_back: bool = True) -> Column:
    """Weekend rule: Sunday moves to Monday, Saturday to Friday (or is dropped)."""
    dow = F.dayofweek(d)
    sat = F.date_sub(d, 1) if saturday_back else F.lit(None).cast(T.DateType())
    return F.when(dow == 1, F.date_add(d, 1)).when(dow == 7, sat).otherwise(d)


def _nyse_rules(y: Column) -> Column:
    """An array of ``(holiday_name, date)``: the observed NYSE holidays of year ``y``, with NULL dates for those not observed.

    A Saturday New Year's Day is not observed (the Friday before belongs to the
    previous year), so every observed date lies in its own year.
    """

    def rule(name: str, day: Column, since: int | None = None) -> Column:
        ok = y >= since if since is not None else F.lit(True)
        return F.struct(F.lit(name).alias("holiday_name"), F.when(ok, day).alias("date"))

    def fixed(m: int, d: int) -> Column:
        return F.make_date(y, F.lit(m), F.lit(d))

    return F.array(
        rule(NEW_YEARS_DAY, _observed(fixed(1, 1), saturday_back=False)),
        rule(MLK_DAY, _nth_weekday(y, 1, "Mon", 3), MLK_FIRST_YEAR),
        rule(WASHINGTONS_BIRTHDAY, _nth_weekday(y, 2, "Mon", 3)),
        rule(GOOD_FRIDAY, F.date_sub(easter_sunday(y), 2)),
        rule(MEMORIAL_DAY, _last_weekday(y, 5, 31, "Mon")),
        rule(JUNETEENTH, _observed(fixed(6, 19)), JUNETEENTH_FIRST_YEAR),
        rule(INDEPENDENCE_DAY, _observed(fixed(7, 4))),
        rule(LABOR_DAY, _nth_weekday(y, 9, "Mon", 1)),
        rule(THANKSGIVING_DAY, _nth_weekday(y, 11, "Thu", 4)),
        rule(CHRISTMAS_DAY, _observed(fixed(12, 25))),
    )


def nyse_holidays(years: DataFrame, year_col: str = "year") -> DataFrame:
    """``(date, holiday_name)``: observed NYSE holidays of every year in ``years``."""
    rules = _nyse_rules(F.col(year_col).cast("int"))
    out = years.select(F.explode(rules).alias("h")).select("h.date", "h.holiday_name")
    return out.where(F.col("date").isNotNull())


def nyse_features(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``is_holiday`` (1 or 0) and ``holiday_name`` (NULL when none) by the NYSE rules of each row's own year.

    Needs neither a calendar nor a join, so ``df`` is read once.
    """
    day = F.col(time_col).cast(T.DateType())
    found = F.filter(_nyse_rules(F.year(day)), lambda h: h["date"] == day)
    names = F.array_sort(F.transform(found, lambda h: h["holiday_name"]))
    return df.select(
        "*",
        F.when(F.size(names) > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_holiday"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("holiday_name"),
    )


def nyse_flags(df: DataFrame, time_col: str) -> DataFrame:
    """Add one 0/1 column per NYSE holiday, 1 on the day it is observed; the form that models take.

    Like :func:`nyse_features` it works from each row's own year, so it serves history and future rows alike.
    """
    day = F.col(time_col).cast(T.DateType())
    found = F.filter(_nyse_rules(F.year(day)), lambda h: h["date"] == day)
    tagged = df.withColumn("__names", F.transform(found, lambda h: h["holiday_name"]))
    flags = {c: F.coalesce(F.array_contains("__names", name), F.lit(False)).cast("int") for name, c in FLAG_COLUMNS.items()}
    return tagged.select(*df.columns, *[flag.alias(c) for c, flag in flags.items()])


def year_span(df: DataFrame, date_col: str) -> DataFrame:
    """Years from the least to the greatest year of a date column: one small row per year."""
    span = df.agg(F.min(F.year(F.col(date_col))).alias("lo"), F.max(F.year(F.col(date_col))).alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))


def calendar_by_date(calendar: DataFrame, date_col: str = "date", name_col: str = "holiday_name") -> DataFrame:
    """One row per date with its distinct names, sorted."""
    return calendar.groupBy(F.col(date_col).alias("__day")).agg(
        F.array_sort(F.collect_set(name_col)).alias("__names")
    )


def holiday_features(
    df: DataFrame,
    time_col: str,
    calendar: DataFrame,
    date_col: str = "date",
    name_col: str = "holiday_name",
    broadcast: bool = False,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_holiday`` (1 or 0) and ``holiday_name`` (NULL when none) to every row.

    ``calendar`` is any ``(date, name)`` table; a date with several names gets
    them sorted and joined with ', '.  Set ``broadcast`` only for a calendar
    whose size is bounded by construction (such as a generated one); otherwise
    adaptive execution decides from its measured size.  Each name in ``flags`` adds
    a 0/1 column of that name, the form that models take.
    """
    by_day = calendar_by_date(calendar, date_col, name_col)
    if broadcast:
        by_day = F.broadcast(by_day)
    day = F.col(time_col).cast(T.DateType())
    joined = df.join(by_day, day == F.col("__day"), "left")
    return joined.select(
        *df.columns,
        F.when(F.col("__names").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_holiday"),
        F.array_join("__names", ", ").alias("holiday_name"),
        *[F.coalesce(F.array_contains("__names", name), F.lit(False)).cast("int").alias(name) for name in flags],
    )
