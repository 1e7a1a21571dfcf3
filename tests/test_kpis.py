"""Daily KPIs on small hand-built inputs, against counts done in Python."""

from __future__ import annotations

from collections import Counter

from logtide.operators import clean, kpis

HITS = [
    # logdate, ip, url
    ("d1", "a", "index"),
    ("d1", "a", "member.php?mod=register"),
    ("d1", "b", "index"),
    ("d1", "c", "member.php?mod=register"),
    ("d1", "c", "index"),
    ("d1", "c", "index"),
    ("d1", None, "index"),
    ("d2", "a", "index"),
    ("d2", "a", "index"),
]


def _hits(spark):
    return spark.createDataFrame(HITS, "logdate string, ip string, url string")


def _expected():
    out = {}
    for day in sorted({h[0] for h in HITS}):
        rows = [h for h in HITS if h[0] == day]
        per_ip = Counter(h[1] for h in rows if h[1] is not None)
        out[day] = (
            len(rows),
            sum("member.php?mod=register" in h[2] for h in rows),
            len(per_ip),
            sum(1 for n in per_ip.values() if n == 1),
        )
    return out


def test_daily_summary_matches_python(spark):
    summary = kpis.daily_summary(clean.kpi_inputs_from_hits(_hits(spark)))
    got = {r.logdate: (r.pv, r.reguser, r.ip, r.jumper) for r in summary.collect()}
    assert got == _expected()
    assert summary.columns == ["logdate", "pv", "reguser", "ip", "jumper"]


def test_single_hit_ips(spark):
    counts = kpis.ip_day_counts(clean.kpi_inputs_from_hits(_hits(spark)))
    got = sorted((r.logdate, r.ip, r.times) for r in kpis.single_hit_ips(counts).collect())
    assert got == [("d1", "b", 1)]


def test_days_without_hits_stay_with_zeros(spark):
    raw = spark.createDataFrame(
        # a made-up day whose only line cannot be parsed
        [("d9", "f", 1, "garbage")],
        "logdate string, file string, line_no long, line string",
    )
    got = kpis.daily_summary(clean.kpi_inputs(raw)).collect()
    assert [(r.logdate, r.pv, r.reguser, r.ip, r.jumper) for r in got] == [("d9", 0, 0, 0, 0)]


def test_zero_fill_adds_requested_days(spark):
    summary = kpis.daily_summary(clean.kpi_inputs_from_hits(_hits(spark)))
    filled = kpis.zero_fill(summary, kpis.labels_frame(spark, ["d1", "d3"]))
    got = {r.logdate: (r.pv, r.ip) for r in filled.collect()}
    assert got == {"d1": (7, 3), "d3": (0, 0)}


def test_hot_address_is_exact(spark):
    # one address holding most rows of a day is still counted exactly
    rows = [("d1", "hot", "index")] * 5000 + [("d1", f"ip{i}", "index") for i in range(50)]
    df = spark.createDataFrame(rows, "logdate string, ip string, url string").repartition(8)
    r = kpis.daily_summary(clean.kpi_inputs_from_hits(df)).first()
    assert (r.pv, r.ip, r.jumper) == (5050, 51, 50)


def test_approx_unique_ips_close(spark):
    rows = [("d1", f"10.0.{i // 256}.{i % 256}", "u") for i in range(3000)] * 2
    df = spark.createDataFrame(rows, "logdate string, ip string, url string")
    est = kpis.approx_unique_ips(clean.kpi_inputs_from_hits(df)).first().ip_estimate
    assert abs(est - 3000) <= 150
