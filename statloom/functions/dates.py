"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, when

from statloom.functions.expressions import ColumnOrName, column

# English month names in calendar order.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    year, month = column(year), column(month)
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )
