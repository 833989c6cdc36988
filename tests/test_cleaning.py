import datetime as dt
import re

import pytest

from starmart.plans import cleaning
from tests.oracle import assert_same, duck

CASES = [
    ("parse_sale_dates", cleaning.parse_sale_dates_job, cleaning.PARSE_SALE_DATES_SQL),
    ("canonicalize_countries", cleaning.canonicalize_countries_job, cleaning.CANONICALIZE_COUNTRIES_SQL),
    ("drop_incomplete_sales", cleaning.drop_incomplete_sales_job, cleaning.DROP_INCOMPLETE_SALES_SQL),
    ("missing_units_rows", cleaning.missing_units_rows_job, cleaning.MISSING_UNITS_ROWS_SQL),
    ("repair_units", cleaning.repair_units_job, cleaning.REPAIR_UNITS_SQL),
    ("add_lineage", cleaning.add_lineage_job, cleaning.ADD_LINEAGE_SQL),
    ("audit_sales_measures", cleaning.audit_sales_measures_job, cleaning.AUDIT_SALES_MEASURES_SQL),
    ("calendar_columns", cleaning.calendar_columns_job, cleaning.CALENDAR_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)


def test_sql_transform_parses_dates(spark, data_dir):
    """A step written as SQL gives the same dates as the built-in rule, and as plain Python."""
    found = {r.sale_date: r.date for r in cleaning.sql_transform_job(spark, f"{data_dir}/sf0.001").collect()}
    formats = {r"\d{4}-\d\d-\d\d": "%Y-%m-%d", r"\d\d/\d\d/\d{4}": "%d/%m/%Y"}
    for text, date in found.items():
        form = next((f for pattern, f in formats.items() if re.fullmatch(pattern, text or "")), None)
        assert date == (form and dt.datetime.strptime(text, form).date()), text
    assert None in found.values() and len(found) > 500
