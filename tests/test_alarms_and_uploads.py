"""Gap alarms and audits after uploads: plain versions, and runs cut into several batches."""

import collections
import datetime as dt

import pytest

from fairscope.operators.metrics import fairness_metrics
from fairscope.plans import stream_jobs
from fairscope.sources.tables import SCHEMAS, SCORE_EXTRACTS_SCHEMA, read_assessments, read_table
from fairscope.streaming import uploads


def plain_alarms(rows):
    """Alarms by walking through each agency's months; rows are (agency, month, unprivileged, flagged)."""
    counts = collections.defaultdict(lambda: [0, 0, 0, 0])
    for agency, month, u, flagged in rows:
        counts[agency, month][0 if u else 2] += 1
        counts[agency, month][1 if u else 3] += flagged
    out, excess, alarmed = [], collections.defaultdict(float), {}
    for (agency, month), (n_u, k_u, n_p, k_p) in sorted(counts.items()):
        if not n_u or not n_p:
            continue
        gap = k_u / n_u - k_p / n_p
        excess[agency] = max(0.0, excess[agency] + gap - 0.1)
        if excess[agency] <= 1e-9:
            excess[agency] = 0.0
            if agency in alarmed:
                out[alarmed.pop(agency)][4] = month
        elif excess[agency] > 0.5 + 1e-9 and agency not in alarmed:
            alarmed[agency] = len(out)
            out.append([agency, month, pytest.approx(gap), pytest.approx(excess[agency]), None])
    return sorted(map(tuple, out), key=lambda r: r[:2])


def screening(i, agency, month, race, score):
    day = dt.datetime(2014 + month // 12, month % 12 + 1, 3)
    values = {"assessment_id": i, "agency_id": agency, "extracted_at": day, "race": race, "two_year_recid": 0, "decile_score": score}
    return tuple(values.get(c) for c in SCHEMAS["assessments"].names)


def test_one_alarm_per_spell_whatever_the_order_and_restarts(spark, tmp_path):
    # Agency 1 is beyond the limit twice, agency 2 once without an end, agency 3 never.
    gaps = {1: [0, 1, 0, -1, -1, 1, 1, 0], 2: [0, 0, 1, 1, 1, 1, 1, 1], 3: [0, 0, 0, 1, -1, 0, 0, 0]}
    rows = []
    for agency, months in gaps.items():
        for month, gap in enumerate(months):
            u, p = (9 if gap > 0 else 1), (9 if gap < 0 else 1)
            u = 9 if agency == 3 and month == 3 else u
            rows += [screening(0, agency, month, "African-American", u), screening(0, agency, month, "Caucasian", p)]
            rows += [screening(0, agency, month, "Caucasian", p)] * (agency == 3)
    want = plain_alarms([(r[2], r[4].date().replace(day=1), r[7] == "African-American", r[15] >= 5) for r in rows])
    path, found = f"{tmp_path}/assessments.parquet", None
    for part in range(4):  # later months first, each with a run of its own
        df = spark.createDataFrame(rows[::-1][part::4], SCHEMAS["assessments"])
        df.write.mode("append").parquet(path)
        found = stream_jobs.stream_gap_alarms(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == want and [r[0] for r in want].count(1) == 2
    assert sorted(map(tuple, stream_jobs.stream_gap_alarms(spark, str(tmp_path)).collect())) == want


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_alarms_on_screenings(spark, data_root, which):
    table = read_assessments(spark, f"{data_root}/{which}").where("race in ('African-American', 'Caucasian') and two_year_recid = 0")
    rows = table.selectExpr("agency_id", "trunc(extracted_at, 'month')", "race = 'African-American'", "coalesce(decile_score, 0) >= 5").collect()
    assert sorted(map(tuple, stream_jobs.stream_gap_alarms(spark, f"{data_root}/{which}").collect())) == plain_alarms(map(tuple, rows))


def test_replaced_empty_and_repeated_uploads(spark, tmp_path):
    # Made-up files: the second upload of agency 1 has no usable line; one data line and a header are sent twice.
    header = "race,two_year_recid,decile_score"
    files = {(1, 1): [header, header, "African-American,0,9", "African-American,0,1"], (2, 2): [header, "Caucasian,0,9", "Caucasian,0,1", "Caucasian,0,1"],
             (3, 1): [header, "Caucasian"], (4, 1): [header, "African-American,0,9"]}
    at = lambda e: dt.datetime(2015, 1, min(e, 3))  # the last two arrive together
    rows = [(e, "x.csv", a, 1 if line == header else 2, line, at(e)) for (e, a), lines in files.items() for line in lines]
    path = f"{tmp_path}/score_extracts.parquet"
    for ids in ((1, 2), (3,), (4,)):
        spark.createDataFrame([r for r in rows if r[0] in ids], SCORE_EXTRACTS_SCHEMA).write.mode("append").parquet(path)
        found = stream_jobs.audit_after_each_upload(spark, str(tmp_path)).collect()
    got = {r.extract_id: (r.files, r.n_u, r.n_p, r.fpr_gap_pp) for r in found}
    assert got == {1: (1, 2, 0, None), 2: (2, 2, 3, pytest.approx(100 / 6)), 3: (2, 0, 3, None), 4: (2, 1, 3, pytest.approx(200 / 3))}


def test_totals_are_carried_between_parts(spark):
    rows = [(e, e % 7, dt.datetime(2015, 1, 1) + dt.timedelta(days=e // 3), *[1] * 10) for e in range(200)]
    got = uploads.audits_after_uploads(spark.createDataFrame(rows, uploads.UPLOADS_SCHEMA), part_rows=20).collect()
    assert {r.extract_id: r.files for r in got} == {e: min(e + 1, 7) for e in range(200)}
