"""The research extract hides patients that stand out, and keeps all others."""

from collections import defaultdict

from wardstats.operators.extracts import research_extract
from wardstats.plans import extracts
from wardstats.sources.tables import Tables

KEY = b"made up for this test"


def _widened(rows, k):
    """The birth ranges of ``(patient, year, month)`` rows by the stated steps, one group at a time."""
    def small(ranges):
        groups = defaultdict(set)
        for (patient, _, month), born in zip(rows, ranges, strict=True):
            groups[born, month].add(patient)
        return [len(groups[born, month]) < k for (_, _, month), born in zip(rows, ranges, strict=True)]

    ranges = [(year, year) for _, year, _ in rows]
    ranges = [born if not few or year is None else (year // 10 * 10, year // 10 * 10 + 9)
              for few, born, (_, year, _) in zip(small(ranges), ranges, rows, strict=True)]
    ranges = [(None, None) if few else born for few, born in zip(small(ranges), ranges, strict=True)]
    return [None if few else born for few, born in zip(small(ranges), ranges, strict=True)]


def test_birth_years_widen_only_where_few_patients_share_them(spark, odd):
    t = Tables(spark, odd)
    out = research_extract(t.admission, t.patient, t.adm_prc, KEY, k=4).collect()
    stays = (t.admission.distinct().join(t.patient.distinct(), "patient_id")
             .selectExpr("patient_id", "year(patient_dob) AS year", "date_format(adm_date_time, 'yyyy-MM') AS month").collect())
    rows = [tuple(r) for r in stays]
    expect = [(*born, month) for born, (_, _, month) in zip(_widened(rows, 4), rows, strict=True) if born]
    found = [(r.born_from, r.born_to, r.admitted_month) for r in out]
    assert sorted(map(str, found)) == sorted(map(str, expect))
    assert {born_to - born_from for born_from, born_to, _ in found if born_from} == {0, 9}


def test_extract_lists_procedures_and_hides_numbers(spark):
    """All rows are made up for this test: three patients born in one year, one born in another."""
    admission = spark.createDataFrame(
        [(1, "2021-03-01 10:00:00", "2021-03-03 09:00:00", 11), (2, "2021-03-05 10:00:00", None, 12), (3, "2021-03-07 10:00:00", None, 13),
         (4, "2021-03-07 10:00:00", None, 11), (5, "2021-03-08 10:00:00", None, 14), (6, "2021-03-09 10:00:00", None, 99)],
        "adm_no long, a string, d string, patient_id long").selectExpr(
        "adm_no", "cast(a AS timestamp_ntz) AS adm_date_time", "cast(d AS timestamp_ntz) AS adm_discharge", "patient_id")
    patient = spark.createDataFrame([(11, "1987-05-05"), (12, "1987-01-01"), (13, "1987-12-31"), (14, "1950-01-01")],
                                    "patient_id long, b string").selectExpr("patient_id", "cast(b AS timestamp_ntz) AS patient_dob")
    charges = spark.createDataFrame([(1, 1, 300), (2, 1, 100), (3, 1, 300), (3, 1, 300)], "adprc_no long, adm_no long, proc_code long").selectExpr(
        "adprc_no", "timestamp_ntz'2021-03-02 00:00:00' AS adprc_date_time", "cast(1 AS decimal(7,2)) AS adprc_pat_cost",
        "cast(1 AS decimal(6,2)) AS adprc_items_cost", "adm_no", "proc_code")
    rows = research_extract(admission, patient, charges, KEY, k=3).collect()
    assert {(r.born_from, r.born_to, r.stay_days, tuple(r.procedures)) for r in rows} == {
        (1987, 1987, 1, (100, 300, 300)), (1987, 1987, None, ())}
    assert len(rows) == 4 and len({r.patient_token for r in rows}) == 3
    other = research_extract(admission, patient, charges, b"another made up key", k=3).collect()
    assert not {r.patient_token for r in rows} & {r.patient_token for r in other}


def test_extract_is_written_as_a_table(spark, sf0001):
    out = extracts.research_extract(spark, sf0001, k=2)
    assert out.columns == ["patient_token", "born_from", "born_to", "admitted_month", "stay_days", "procedures"]
    assert "research_extract.parquet" in out.inputFiles()[0]
