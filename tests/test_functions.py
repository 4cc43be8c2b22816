"""Edge cases of the column expressions, in strict ("raise") and lenient ("null") modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidymart import functions as TF
from tidymart.schemas import SERVICE_CATEGORIES

ERROR = object()


def evaluate(spark, values, expr):
    """Evaluate ``expr`` (a function of the column) on each value; ERROR where it fails. All
    values are tried in one job first, and one at a time only when that job fails."""
    batch = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    try:
        rows = batch.select("i", expr(F.col("x")).alias("y")).collect()
        return [r["y"] for r in sorted(rows, key=lambda r: r["i"])]
    except Exception:
        pass
    out = []
    for v in values:
        df = spark.createDataFrame([(v,)], "x string")
        try:
            out.append(df.select(expr(F.col("x")).alias("y")).collect()[0]["y"])
        except Exception:
            out.append(ERROR)
    return out


def check(spark, cases, expr):
    values = [c[0] for c in cases]
    assert evaluate(spark, values, expr) == [c[1] for c in cases]


def test_canonical_uuid(spark):
    check(spark, [
        ("{ABCDEF01-2345-6789-ABCD-EF0123456789}", "abcdef01-2345-6789-abcd-ef0123456789"),
        ("abcdef0123456789abcdef0123456789", "abcdef01-2345-6789-abcd-ef0123456789"),
        ("ABCDEF01-2345-6789-abcd-ef0123456789", "abcdef01-2345-6789-abcd-ef0123456789"),
        ("not-a-uuid", ERROR),
        ("{abcdef0123456789abcdef0123456789", ERROR),
        (" abcdef0123456789abcdef0123456789", ERROR),
        ("TBD", ERROR),
        (None, None),
    ], TF.canonical_uuid)


def test_canonical_uuid_lenient_and_idempotent(spark):
    check(spark, [("not-a-uuid", None), ("{ABCDEF0123456789ABCDEF0123456789}", "abcdef01-2345-6789-abcd-ef0123456789")],
          lambda c: TF.canonical_uuid(c, on_error="null"))
    check(spark, [("ABCDEF0123456789ABCDEF0123456789", "abcdef01-2345-6789-abcd-ef0123456789")],
          lambda c: TF.canonical_uuid(TF.canonical_uuid(c)))


def test_title_case(spark):
    check(spark, [("DESIGN", "Design"), ("ux/ui", "Ux/Ui"), ("de5ign", "De5ign"), ("", ""),
                  ("  customer  service ", "  Customer  Service "), ("one-TIME", "One-Time"),
                  ("éCOLE", "École"), (None, None)], TF.title_case)
    check(spark, [("ux/ui", "Ux/Ui")], lambda c: TF.title_case(TF.title_case(c)))
    # One character maps to one character: sharp s has no single upper-case letter.
    check(spark, [("ßAD", "ßad"), ("straße", "Straße"), ("İSTANBUL", "İstanbul")], TF.title_case)


def test_lower_text_is_one_to_one(spark):
    check(spark, [("İSTANBUL", "istanbul"), ("ÜBER", "über"), ("Customer_1", "customer_1"), (None, None)],
          TF.lower_text)


def test_normalize_customer_name(spark):
    check(spark, [("customer305", "customer_305"), ("custmer_305", "customer_305"),
                  ("customer_007", "customer_007"), ("customer_3x5", "customer_3"),
                  ("custmer305", None), ("customer__305", None), ("customer 42", "customer_42"),
                  ("customer_12_34", "customer_12"), ("", None), (None, None)],
          TF.normalize_customer_name)


def test_parse_mixed_date(spark):
    d = dt.date
    check(spark, [
        ("03/04/2024", d(2024, 3, 4)), ("2024/03/04", d(2024, 3, 4)), ("2024-03-04", d(2024, 3, 4)),
        ("03-04-2024", d(2024, 4, 3)), ("03.04.2024", d(2024, 4, 3)), ("2024.03.04", d(2024, 3, 4)),
        ("03/04/69", d(2069, 3, 4)), ("03/04/70", d(1970, 3, 4)), ("3/4/2024", None),
        ("Mar 04, 2024", None), (" 2024-03-04", None), ("", None), (None, None),
        ("12.25.2024", ERROR), ("02/30/2024", ERROR), ("13/01/2024", ERROR),
    ], TF.parse_mixed_date)
    check(spark, [("02/30/2024", None), ("03/04/2024", d(2024, 3, 4))],
          lambda c: TF.parse_mixed_date(c, on_error="null"))


def test_parse_count(spark):
    check(spark, [("042", 42), ("fifty", 50), ("hundred", 100), ("Fifty", None), ("-5", None),
                  ("12.0", None), (" 40", None), ("", None), ("many", None), (None, None),
                  ("2147483647", 2147483647), ("2147483648", ERROR)], TF.parse_count)
    check(spark, [("2147483648", None)], lambda c: TF.parse_count(c, on_error="null"))


def test_parse_amount(spark):
    D = Decimal
    check(spark, [
        ("$1200.5", D("1200.50")), ("1200 USD", D("1200.00")), ("12k", D("12000.00")),
        ("1.5k", D("1.50")), ("k", D("0.00")), ("-1.005", D("-1.01")), ("1.005", D("1.01")),
        ("1234  USD ", D("1234.00")), (" 12 ", D("12.00")), (None, None),
        ("$5k", ERROR), ("5k USD", ERROR), ("1200$", ERROR), ("USD 100", ERROR), ("5K", ERROR),
        ("1,200", ERROR), ("10000000000", ERROR), ("", ERROR),
    ], TF.parse_amount)
    check(spark, [("$5k", None), ("12k", D("12000.00"))], lambda c: TF.parse_amount(c, on_error="null"))


def test_parse_amount_thousands(spark):
    D = Decimal
    check(spark, [("1.5k", D("1500.00")), ("$12", D("12.00")), ("12 USD", D("12.00")), ("12USD", D("12.00")),
                  ("-2.5", D("-2.50")), (" 7 ", D("7.00")), ("0.005k", D("5.00")), ("1.0049", D("1.00")),
                  ("$5k", None), ("5K", None), ("1,234", None), ("USD 12", None), ("12$", None), ("k", None),
                  ("9999999999.99", D("9999999999.99")), ("10000000000", None), ("10000000k", None), (None, None)],
          TF.parse_amount_thousands)


def test_cast_int(spark):
    check(spark, [("42", 42), (" 42 ", 42), ("042", 42), ("-7", -7), ("+7", 7), (None, None),
                  ("42.0", ERROR), ("N/A", ERROR), ("", ERROR), ("2147483648", ERROR)], TF.cast_int)
    check(spark, [("42.0", None), ("N/A", None), ("-2147483648", -2147483648)],
          lambda c: TF.cast_int(c, on_error="null"))


def test_repair_category(spark):
    check(spark, [("Desgn", "Design"), ("design", "Design"), ("Désign", "Design"), ("Desing", "Desing"),
                  ("DESIGN", "DESIGN"), ("Design", "Design"), ("", ""), (None, None)],
          lambda c: TF.repair_category(c, SERVICE_CATEGORIES))
    # The first close category wins over an exact later match.
    check(spark, [("Car", "Cat")], lambda c: TF.repair_category(c, ["Cat", "Car"]))
    # A bound of 1 repairs nothing; a bound of 3 allows two edits.
    check(spark, [("Desgn", "Desgn")], lambda c: TF.repair_category(c, SERVICE_CATEGORIES, 1))
    check(spark, [("Desing", "Design")], lambda c: TF.repair_category(c, SERVICE_CATEGORIES, 3))
    with pytest.raises(ValueError):
        TF.repair_category("", SERVICE_CATEGORIES)


def test_repair_category_is_idempotent(spark):
    values = ["Desgn", "Suport", "Consultin", "DESIGN", "x", None]
    once = evaluate(spark, values, lambda c: TF.repair_category(c, SERVICE_CATEGORIES))
    twice = evaluate(spark, values, lambda c: TF.repair_category(TF.repair_category(c, SERVICE_CATEGORIES),
                                                                SERVICE_CATEGORIES))
    assert once == twice


def test_nearest_category(spark):
    out = evaluate(spark, ["Desgn", "Xyz"], lambda c: F.to_json(TF.nearest_category(c, SERVICE_CATEGORIES)))
    assert out[0] == '{"distance":1,"position":2,"category":"Design"}'
    assert '"position":' in out[1]


def test_date_shape(spark):
    check(spark, [("03/04/2024", "MM/DD/YYYY"), ("03/04/24", "MM/DD/YY"), ("2024.03.04", "YYYY.MM.DD"),
                  ("x", "other"), (None, "null")], TF.date_shape)


def test_amounts_need_a_column_name():
    from tidymart.functions.numbers import parse_amount
    for wrong in ("", "  ", 5):
        with pytest.raises(ValueError):
            parse_amount(wrong)


def test_capital_sigma_has_one_small_form(spark):
    from tidymart.functions.text import lower_text
    row = spark.createDataFrame([("\u039f\u03a3 \u03a3\u0391",)], "t string").select(lower_text("t")).first()
    assert row[0] == "\u03bf\u03c3 \u03c3\u03b1"
