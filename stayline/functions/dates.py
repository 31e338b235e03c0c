"""Calendar arithmetic on columns, and on the plain dates that parameterise a run."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    dayofmonth,
    greatest,
    least,
    lit,
    pmod,
    trunc,
    when,
)

# The day that queries report on when the caller names none.
DEFAULT_AS_OF = date(2024, 6, 30)


def month_end(day: date) -> date:
    """The last day of the month that holds `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def shift_months(day: date, months: int) -> date:
    """The same day some months later or earlier, clamped to the end of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last = month_end(date(year, month + 1, 1))
    return last.replace(day=min(day.day, last.day))


def recent_month_ends(through: date, count: int) -> list[date]:
    """The latest `count` month ends on or before `through`, oldest first."""
    latest = 0 if through == month_end(through) else -1
    return [
        month_end(shift_months(through, latest - back))
        for back in reversed(range(count))
    ]


def month_start(day: Column | str) -> Column:
    """The first day of the month that holds `day`."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Months since the year 0, so that a difference counts calendar months."""
    return F.year(day) * 12 + F.month(day)


def month_number_to_date(number: Column) -> Column:
    """The first day of the month with that `month_number`."""
    return add_months(lit(date(2000, 1, 1)), number - (2000 * 12 + 1))


def whole_months(start: Column, stop: Column) -> Column:
    """Completed months from `start` to `stop`, or 0 if `stop` comes first.

    A month completes when the start's day of month comes up again, so 31 January to 28 February
    is 0. `months_between` would call that a whole month.
    """
    unfinished = (dayofmonth(stop) < dayofmonth(start)).cast("int")
    return greatest(month_number(stop) - month_number(start) - unfinished, lit(0))


def add_months_iteratively(start: Column, steps: Column) -> Column:
    """The date reached by adding one month `steps` times, each time clamped to the month's end.

    A day lost to a short month never comes back: 31 January, 28 February, 28 March. The shortest
    month passed is always one of the first two months or one of the first two Februaries, so four
    probes replace the walk.
    """
    to_february = pmod(1 - F.month(start), 12) + 1
    probes = (lit(1), lit(2), to_february, to_february + 12)
    day = least(
        *(dayofmonth(add_months(start, least(steps, probe))) for probe in probes)
    )
    jumped = add_months(start, steps)
    return when(dayofmonth(start) <= 28, jumped).otherwise(
        date_add(month_start(jumped), day - 1)
    )


def monthly_date_count(start: Column, stop: Column) -> Column:
    """How many dates lie from `start` through `stop`, if they advance as in `step_months`."""
    steps = month_number(stop) - month_number(start)
    last_is_reached = (add_months_iteratively(start, steps) <= stop).cast("int")
    return when(start <= stop, steps + last_is_reached).otherwise(0)
