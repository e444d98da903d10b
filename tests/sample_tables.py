"""A small retail dataset with a known defect layout.

Names, emails and phone numbers are made up for the tests.  Rows are listed
in order; comments name the rules each row breaks.
"""

from __future__ import annotations

CUSTOMERS = [
    ("C001", "Asha Rao", "asha@example.com", "9876543210", "KA", "2024-01-05", "CRM"),
    ("C002", "Ben Li", "ben@example.com", "9876543211", "MH", "2024-01-06", "WEB"),
    ("C003", "Chen Wu", "chen.example.com", "9876543212", "TN", "2024-01-07", "CRM"),  # invalid email
    ("C004", "Dia Sen", "", "9876543213", "", "2024-01-08", "CRM"),  # missing email, state
    ("C005", "Eli Roy", "eli@example.com", "12345", "GJ", "2024-01-09", "WEB"),  # bad phone
    ("C006", "Fay Kim", "fay@@example.com", "9876543215", "KL", "2024-01-10", "CRM"),  # invalid email
    ("C007", "Gus Oh", "gus@example.com", "9876543216", "DL", "2024-01-11", "CRM"),  # duplicate
    ("C007", "Gus Oh", "gus@example.com", "9876543216", "DL", "2024-01-11", "CRM"),  # duplicate
    ("C009", "Ida Pal", "ida@example.com", "9876543218", "UP", "2024-01-13", "WEB"),
    ("C010", "Jon Das", "jon@examplecom", "9876543219", "NULL", "2024-01-14", "CRM"),  # dotless domain, no state
    ("C011", "Kai Jo", "kai@example.com", "9876543220", "WB", "2024-01-15", "CRM"),
    ("C012", "Lea Ng", "null", "98765ABCDE", "OR", "2024-01-16", "WEB"),  # missing email, bad phone
    ("C013", "Max Bo", "max@example.com", "9876543222", "PB", "2024-01-17", "CRM"),
    ("", "Nia Lo", "nia@example.com", "9876543223", "HR", "2024-01-18", "WEB"),  # missing id
    ("C015", "Oz Fa", "oz@example.com", "9876543224", " ", "2024-01-19", "CRM"),  # missing state
    ("C016", "Pia Qi", "pia@example.com", "9876543225", "AS", "2024-01-20", "CRM"),
]

ORDERS = [
    ("O001", "C001", "2025-01-10", "100.00", "COMPLETED"),
    ("O002", "C002", "2025-02-10", "200.00", "SHIPPED"),
    ("O003", "C003", "2025-03-10", "300.00", "PENDING"),  # customer quarantined later
    ("O004", "C004", "2027-01-15", "400.00", "COMPLETED"),  # future; customer quarantined later
    ("O005", "C005", "2025-05-10", "-50.00", "CANCELLED"),  # negative
    ("O006", "C999", "2025-06-10", "60.00", "COMPLETED"),  # orphan
    ("O007", "", "2025-07-10", "70.00", "COMPLETED"),  # missing customer
    ("O008", "C007", "2025-08-10", "80.00", "SHIPPED"),  # duplicate
    ("O008", "C007", "2025-08-10", "80.00", "SHIPPED"),  # duplicate
    ("O010", "C009", "2028-02-01", "90.00", "COMPLETED"),  # future
    ("O011", "C998", "2025-09-10", "110.00", "RETURNED"),  # orphan
    ("O012", "C011", "2025-10-10", "-12.50", "COMPLETED"),  # negative
    ("O013", "C013", "2025-11-10", "130.00", "COMPLETED"),
    ("O014", "C015", "2025-12-10", "140.00", "SHIPPED"),
    ("O015", "C997", "2026-01-10", "150.00", "PENDING"),  # orphan
]

PRODUCTS = [
    ("P01", "Lamp", "Home", "10.00", "Y"),
    ("P02", "Desk", "Home", "20.00", "Y"),
    ("P03", "Pen", "Office", "2.00", "N"),
    ("P04", "Cup", "", "3.00", "Y"),  # missing category
    ("P05", "Mug", "Kitchen", "-5.00", "Y"),  # negative price
    ("P06", "Bag", "Travel", "30.00", "Y"),
    ("P07", "Hat", "Apparel", "15.00", "MAYBE"),  # duplicate id, bad flag
    ("P07", "Hat", "Apparel", "15.00", "N"),  # duplicate id
    ("P09", "Map", "Travel", "-8.00", "N"),  # negative price
    ("P10", "Fan", "", "25.00", "Y"),  # missing category
    ("P11", "Key", "Home", "1.00", "Y"),
    ("P12", "Box", "Office", "4.00", "Q"),  # bad flag
    ("P13", "Rug", "Home", "40.00", "Y"),
    ("P14", "Tie", "NULL", "12.00", "N"),  # missing category
    ("P15", "Cap", "Apparel", "9.00", "Y"),
]


def sample_tables(spark):
    from dqloop.functions.values import normalize_frame
    from dqloop.sources.tables import RAW_COLUMNS, raw_schema

    data = {"raw_customers": CUSTOMERS, "raw_orders": ORDERS, "raw_products": PRODUCTS}
    return {t: normalize_frame(spark.createDataFrame(rows, raw_schema(RAW_COLUMNS[t]))) for t, rows in data.items()}
