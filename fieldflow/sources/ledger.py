"""Scanner for raw customer and order text files (pipe-separated, no header).

Input is a table of ``(path, line_no, line)`` rows. A line is cleaned of one trailing
carriage return; blank lines are skipped. Files named ``...customer.tbl`` hold
customers (8 fields), files named ``...orders.tbl`` hold orders (9 fields). Numeric
and date fields are trimmed and parsed strictly; text fields are kept exactly as
stored. Lines that cannot be read go to a quarantine with the first reason found:
``field_count``, ``bad_number``, ``bad_date`` or, for other files, ``unknown_file``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.functions.text import (field, is_blank, parse_date, parse_double, parse_int,
                                      parse_long, split_exact, strip_carriage_return)
from fieldflow.schemas import CUSTOMER_FIELDS, ORDER_FIELDS

CUSTOMER_FILE_SUFFIX = "customer.tbl"
ORDER_FILE_SUFFIX = "orders.tbl"

# Parser of each typed field, by position; other fields are text kept as stored.
_CUSTOMER_PARSERS = {0: parse_long, 3: parse_int, 5: parse_double}
_ORDER_PARSERS = {0: parse_long, 1: parse_long, 3: parse_double, 7: parse_int}
_ORDER_DATE_FIELD = 4


def _typed(fields: Column, names: list[str], parsers: dict) -> list[Column]:
    out = []
    for i, name in enumerate(names):
        raw = field(fields, i)
        if i in parsers:
            out.append(parsers[i](raw).alias(name))
        elif name == "orderdate":
            out.append(parse_date(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def _numbers_ok(fields: Column, parsers: dict) -> Column:
    ok = F.lit(True)
    for i, parser in parsers.items():
        ok = ok & parser(field(fields, i)).isNotNull()
    return ok


def _cleaned(lines: DataFrame) -> DataFrame:
    clean = strip_carriage_return(F.col("line"))
    return (lines.select("path", "line_no", "line", clean.alias("_text"))
            .where(~is_blank(F.col("_text")))
            .withColumn("_fields", split_exact(F.col("_text"), "|")))


def _file_kind() -> Column:
    return (F.when(F.col("path").endswith(CUSTOMER_FILE_SUFFIX), F.lit("customer"))
            .when(F.col("path").endswith(ORDER_FILE_SUFFIX), F.lit("order")))


def _customer_reason(fields: Column) -> Column:
    return (F.when(F.size(fields) != len(CUSTOMER_FIELDS), F.lit("field_count"))
            .when(~_numbers_ok(fields, _CUSTOMER_PARSERS), F.lit("bad_number")))


def _order_reason(fields: Column) -> Column:
    return (F.when(F.size(fields) != len(ORDER_FIELDS), F.lit("field_count"))
            .when(~_numbers_ok(fields, _ORDER_PARSERS), F.lit("bad_number"))
            .when(parse_date(field(fields, _ORDER_DATE_FIELD)).isNull(), F.lit("bad_date")))


def scan_customers(lines: DataFrame) -> DataFrame:
    """Typed customer rows of every good line in a customer file, with path and line_no."""
    rows = _cleaned(lines.where(F.col("path").endswith(CUSTOMER_FILE_SUFFIX)))
    good = rows.where(_customer_reason(F.col("_fields")).isNull())
    return good.select("path", "line_no",
                       *_typed(F.col("_fields"), CUSTOMER_FIELDS, _CUSTOMER_PARSERS))


def scan_orders(lines: DataFrame) -> DataFrame:
    """Typed order rows of every good line in an order file, with path and line_no."""
    rows = _cleaned(lines.where(F.col("path").endswith(ORDER_FILE_SUFFIX)))
    good = rows.where(_order_reason(F.col("_fields")).isNull())
    return good.select("path", "line_no",
                       *_typed(F.col("_fields"), ORDER_FIELDS, _ORDER_PARSERS))


def ledger_quarantine(lines: DataFrame, kinds: tuple[str, ...] = ("customer", "order",
                                                                  "unknown")) -> DataFrame:
    """Every non-blank line that is not a good line, with the raw text and the reason.

    ``kinds`` selects which files to report: customer files, order files and files of
    neither kind (reported as ``unknown_file``).
    """
    rows = _cleaned(lines).withColumn("_kind", _file_kind())
    fields = F.col("_fields")
    reason = (F.when(F.col("_kind") == "customer", _customer_reason(fields))
              .when(F.col("_kind") == "order", _order_reason(fields))
              .otherwise(F.lit("unknown_file")))
    kind_filter = F.lit(False)
    if "customer" in kinds:
        kind_filter = kind_filter | (F.col("_kind") == "customer")
    if "order" in kinds:
        kind_filter = kind_filter | (F.col("_kind") == "order")
    if "unknown" in kinds:
        kind_filter = kind_filter | F.col("_kind").isNull()
    return (rows.where(kind_filter).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))


def _mixed_reason(fields: Column) -> Column:
    """Why a line is neither a customer nor an order by its field count; NULL for a good line."""
    n = F.size(fields)
    return (F.when(n == len(CUSTOMER_FIELDS), _customer_reason(fields))
            .when(n == len(ORDER_FIELDS), _order_reason(fields))
            .otherwise(F.lit("field_count")))


def scan_mixed_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Customer and order lines of any files, told apart by field count alone.

    8 fields make a customer, 9 an order. Returns a row per line whose fields all parse:
    record, custkey, name and address (customers), price and orderdate (orders). Other
    non-blank lines give no row (:func:`mixed_quarantine` lists them); with ``strict`` the
    first of them fails the job when it runs.
    """
    fields = F.col("_fields")
    is_customer = F.size(fields) == len(CUSTOMER_FIELDS)
    reason = _mixed_reason(fields)
    good = reason.isNull()
    if strict:
        message = F.concat(reason, F.lit(" at "), F.col("path"), F.lit(":"),
                           F.col("line_no").cast("string"))
        good = F.when(good, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return _cleaned(lines).where(good).select(
        F.when(is_customer, F.lit("customer")).otherwise(F.lit("order")).alias("record"),
        F.when(is_customer, parse_long(field(fields, 0)))
        .otherwise(parse_long(field(fields, 1))).alias("custkey"),
        F.when(is_customer, field(fields, 1)).alias("name"),
        F.when(is_customer, field(fields, 2)).alias("address"),
        F.when(~is_customer, parse_double(field(fields, 3))).alias("price"),
        F.when(~is_customer, parse_date(field(fields, 4))).alias("orderdate"),
    )


def mixed_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that :func:`scan_mixed_records` leaves out, with the raw text and the reason."""
    return _cleaned(lines).withColumn("reason", _mixed_reason(F.col("_fields"))) \
        .where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
