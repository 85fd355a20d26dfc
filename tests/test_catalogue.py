"""The report catalogue fills missing cells and changes no other."""

from __future__ import annotations

from readlens.operators.catalogue import fill_from_catalogue, report_catalogue

# Made-up events: title, authors and product as the exports write them.
ROWS = [
    ("T", "B Lee;A Roy", "Bonds"),
    ("T", " B Lee ; A Roy; ", "Bonds"),
    ("T", "A Roy", None),
    ("T", " ; ", "Rates"),
    ("T", None, None),
    ("tie", "Z", "b"),
    ("tie", "Y", "a"),
    ("none", None, None),
]


def test_the_most_frequent_cells_fill_the_missing_ones(spark):
    clean = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], "row_no int, report_title string, authors string, leaf_product string")
    catalogue = report_catalogue(clean)
    found = {r["report_title"]: tuple(r)[1:] for r in catalogue.collect()}
    assert found == {
        "T": (["B Lee", "A Roy"], "Bonds", 5, 2, 2),
        "tie": (["Y"], "a", 2, 0, 0),
        "none": (None, None, 1, 0, 0),
    }
    filled = [tuple(r)[1:] for r in fill_from_catalogue(clean, catalogue).orderBy("row_no").collect()]
    expected = [list(r) for r in ROWS]
    expected[2][2] = expected[4][2] = "Bonds"
    expected[3][1] = expected[4][1] = "B Lee; A Roy"
    assert filled == [tuple(r) for r in expected]
