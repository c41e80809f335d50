from loadcast.plans import station_features as sf


def expected_sizes(n):
    m = round(0.3 * n) if n >= 1000 else n
    f = max(int(0.8 * m), 1)
    return m, (m - 1 if f == m else f)


def test_sample_sizes_and_determinism(spark, odd):
    merged = sf.merged_series(spark, odd).groupBy("station_ref_id").count().collect()
    a = sf.selection_sample(spark, odd).cache()
    got = {(r.station_ref_id, r.part): r["count"] for r in a.groupBy("station_ref_id", "part").count().collect()}
    for r in merged:
        m, f = expected_sizes(r["count"])
        assert got.get((r.station_ref_id, "fit"), 0) == f
        assert got.get((r.station_ref_id, "validation"), 0) == m - f
    assert a.select("station_ref_id", "ts").distinct().count() == a.count()
    b = sf.selection_sample(spark, odd)
    assert a.exceptAll(b).count() == 0
    c = sf.selection_sample(spark, odd, seed=7)
    assert a.select("station_ref_id", "ts").exceptAll(c.select("station_ref_id", "ts")).count() > 0
