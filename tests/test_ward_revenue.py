"""Charges are booked to the bed entered last among those that fit."""

from decimal import Decimal as D

from wardstats.operators.wards import revenue_by_ward


def test_overlapping_and_missing_beds(spark):
    """All rows are made up for this test: one patient moves from ward 1 to 2 and back while 1 stays occupied."""
    ward = spark.createDataFrame([(1, "North"), (2, "South"), (3, "West")], "ward_id long, ward_name string")
    beds = spark.createDataFrame(
        [(7, 1, "2021-01-30 08:00:00", None), (7, 2, "2021-01-31 08:00:00", "2021-01-31 20:00:00"),
         (7, 3, "2021-01-31 08:00:00", "2021-01-31 20:00:00"), (7, 3, "2021-02-01 09:00:00", "2021-02-01 09:00:00"),
         (7, 8, "2021-02-02 00:00:00", None)], "adm_no long, ward_id long, e string, l string").selectExpr(
        "adm_no", "ward_id", "cast(e AS timestamp_ntz) AS entered_at", "cast(l AS timestamp_ntz) AS left_at")
    at = ["2021-01-30 07:59:59", "2021-01-30 08:00:00", "2021-01-31 19:59:59", "2021-01-31 20:00:00", "2021-02-01 09:00:00",
          "2021-02-03 00:00:00", "2021-02-03 00:00:00"]
    charges = spark.createDataFrame([(n, t, None if n == 6 else D("1.50"), 7) for n, t in enumerate(at)] + [(9, at[0], D("2.00"), 8)],
                                    "adprc_no long, t string, c decimal(7,2), adm_no long").selectExpr(
        "adprc_no", "cast(t AS timestamp_ntz) AS adprc_date_time", "c AS adprc_pat_cost", "cast(1 AS decimal(6,2)) AS adprc_items_cost",
        "adm_no", "cast(1 AS long) AS proc_code")
    assert {tuple(r) for r in revenue_by_ward(charges, beds, ward).collect()} == {
        (None, "2021-01", None, 2, D("5.50")), (1, "2021-01", "North", 2, D("5.00")), (2, "2021-01", "South", 1, D("2.50")),
        (1, "2021-02", "North", 1, D("2.50")), (8, "2021-02", None, 2, D("2.50"))}
