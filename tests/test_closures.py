from cairn.plans.closures import closed_routes_by_day


def test_closures_cover_their_days_within_the_year(spark):
    rows = [("A", "2024-12-30", "2025-1-2"), ("A", "2025-01-02", " 2025-01-03 "), ("B", "2025-12-30", None),
            ("C", "2025-12-31", "2025-02-30"), ("D", "soon", "2025-01-05"), ("E", "2025-03-02", "2025-03-01"),
            ("F", "2026-01-01", None)]
    closures = spark.createDataFrame(rows, "RouteId string, StartDate string, EndDate string")
    got = sorted((r.route_id, str(r.day)) for r in closed_routes_by_day(closures).collect())
    assert got == [("A", "2025-01-01"), ("A", "2025-01-02"), ("A", "2025-01-03"), ("B", "2025-12-30"),
                   ("B", "2025-12-31"), ("C", "2025-12-31")]
