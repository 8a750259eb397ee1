"""Column expressions for the bank's business rules.

Every function returns a ``Column`` built from Spark's own functions, so the
rules run inside whole-stage code generation on the executors.  Parsing
helpers fail the running job with a clear message instead of turning bad
text into NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
# yyyy-MM-dd HH:mm:ss with an optional fraction of up to six digits.
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Transaction types that take money out of the account; all others add to it.
OUTFLOW_TYPES = ("DEBIT", "TRANSFER_OUT", "TARIK_TUNAI", "PEMBAYARAN")

# Segment bounds: a value takes the first label whose bound it is below,
# otherwise the last label (a NULL value also lands in the last label).
CREDIT_SCORE_SEGMENTS = ((580, "Poor"), (670, "Fair"), (740, "Good"),
                         (800, "Very Good"), (None, "Exceptional"))
SALARY_SEGMENTS = ((5_000_000, "Low"), (15_000_000, "Lower Middle"),
                   (30_000_000, "Middle"), (50_000_000, "Upper Middle"),
                   (None, "High"))
TENURE_SEGMENTS = ((1, "New (<1y)"), (3, "Growing (1-3y)"),
                   (7, "Established (3-7y)"), (None, "Loyal (7y+)"))
AMOUNT_SEGMENTS = ((100_000, "Micro"), (1_000_000, "Small"),
                   (5_000_000, "Medium"), (20_000_000, "Large"),
                   (None, "Very Large"))

# Indonesian month names, January to December, and weekday names, Monday to
# Sunday, as the calendar feed spells them.
MONTH_NAMES_ID = ("Januari", "Februari", "Maret", "April", "Mei", "Juni",
                  "Juli", "Agustus", "September", "Oktober", "November",
                  "Desember")
DAY_NAMES_ID = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")

# Text a CSV reader treats as missing, as pandas does by default.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN",
             "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
             "None", "n/a", "nan", "null")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_bool(c: str | Column) -> Column:
    """True only for 'true' in any letter case; NULL, 't', '1', ' True' are false."""
    return F.lower(col(c)).eqNullSafe(F.lit("true"))


def flag_equals(c: str | Column, value: str) -> Column:
    """Case-blind, untrimmed equality with a literal; NULL gives false."""
    return F.upper(col(c)).eqNullSafe(F.lit(value.upper()))


def fail(message: str | Column) -> Column:
    msg = F.lit(message) if isinstance(message, str) else message
    return F.raise_error(msg)


def parse_date(c: str | Column, fmt: str = DATE_FORMAT, what: str = "date") -> Column:
    """Text to DATE by pattern; NULL stays NULL and any other text fails the job."""
    c = col(c)
    parsed = F.try_to_date(c, fmt)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, fail(F.concat(F.lit(f"bad {what}: "), c))).otherwise(parsed)


def try_timestamp(c: str | Column) -> Column:
    """Text to a zone-less timestamp, whatever the session's time zone; bad text gives NULL."""
    c = col(c)
    return F.when(c.rlike(TIMESTAMP_FORM), c.try_cast("timestamp_ntz"))


def parse_timestamp(c: str | Column, what: str = "timestamp") -> Column:
    """Text to a zone-less timestamp with an optional fraction; bad text fails."""
    c = col(c)
    parsed = try_timestamp(c)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, fail(F.concat(F.lit(f"bad {what}: "), c))).otherwise(parsed)


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def whole_years(start: str | Column, end: str | Column) -> Column:
    """Completed calendar years from start to end, negative if start is later."""
    return F.timestamp_diff("YEAR", col(start).cast("timestamp_ntz"),
                            col(end).cast("timestamp_ntz")).cast("short")


def date_key(d: str | Column) -> Column:
    """A date as a yyyymmdd integer."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: str | Column) -> Column:
    """A yyyymmdd integer back to a date."""
    return F.to_date(col(k).cast("string"), "yyyyMMdd")


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(col(d)) + 1).cast("int")


def is_weekend(d: str | Column) -> Column:
    return F.coalesce(iso_weekday(d).isin(6, 7), F.lit(False))


def iso_year(d: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), col(d)).cast("int")


def month_label(d: str | Column) -> Column:
    """English short month and year, such as 'May 2024'."""
    return F.date_format(col(d), "MMM yyyy")


def bucketize(value: str | Column, bounds: Sequence[tuple]) -> Column:
    """First label whose bound the value is strictly below, else the last label."""
    v = col(value)
    expr = None
    for bound, label in bounds[:-1]:
        cond = v < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    last = bounds[-1][1]
    return F.lit(last) if expr is None else expr.otherwise(last)


def post_balance(tx_type: str | Column, balance: str | Column,
                 amount: str | Column) -> Column:
    """Balance after a transaction: minus the amount for outflows, plus otherwise."""
    t = F.upper(col(tx_type))
    b, a = col(balance), col(amount)
    return F.when(t.isin(*OUTFLOW_TYPES), b - a).otherwise(b + a)


def padded_code(prefix: str, ident: str | Column, width: int) -> Column:
    """prefix + the id's digits zero-padded to at least ``width``; never cut."""
    return F.format_string(f"{prefix}%0{width}d", col(ident))


def reference_code(tx_date: str | Column, ident: str | Column) -> Column:
    """'REF' + yyyymmdd of the transaction date + the id padded to 8 digits."""
    digits = F.regexp_replace(col(tx_date), "-", "")
    return F.concat(F.lit("REF"), digits, F.format_string("%08d", col(ident)))


def conform_text(c: str | Column, limit: int, name: str) -> Column:
    """Enforce varchar(limit): longer text fails unless the excess is spaces."""
    c = col(c)
    fits = F.length(c) <= limit
    spaces_only = F.length(F.rtrim(c)) <= limit
    return (F.when(c.isNull() | fits, c)
            .when(spaces_only, F.substring(c, 1, limit))
            .otherwise(fail(F.concat(F.lit(f"{name} longer than {limit}: "), c))))


def conform_decimal(c: str | Column, precision: int, scale: int, name: str) -> Column:
    """Round half away from zero to the scale; a value that overflows fails."""
    c = col(c)
    out = c.try_cast(f"decimal({precision},{scale})")
    bad = c.isNotNull() & out.isNull()
    return F.when(bad, fail(F.concat(F.lit(f"{name} overflows decimal({precision},{scale}): "),
                                     c.cast("string")))).otherwise(out)


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The reference day for ages: a fixed date, or today when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def micros(ts: str | Column) -> Column:
    """A zone-less timestamp as microseconds since 1970-01-01, as a long."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col(ts))


def hour_start(ts: str | Column) -> Column:
    """The start of the clock hour holding a zone-less timestamp."""
    past = F.pmod(micros(ts), F.lit(3_600_000_000)).cast("decimal(18,0)") / 1_000_000
    return col(ts) - F.make_dt_interval(secs=past.cast("decimal(18,6)"))


def week_start(d: str | Column) -> Column:
    """The Monday starting the ISO week of a date."""
    return F.date_sub(col(d), F.weekday(col(d)))


def is_status(c: str | Column, value: str) -> Column:
    """Exact status test: case and spaces count, NULL is false."""
    return col(c).eqNullSafe(F.lit(value))
