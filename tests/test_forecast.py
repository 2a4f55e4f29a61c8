"""The MRR forecast: better than repeating the last figure, and blind to what came later."""

from pyspark.sql import functions as F

from tenantscope.operators.forecast import forecast_error, mrr_forecast
from tenantscope.sources.tables import Portfolio, load_portfolio
from tests.portfolio_builder import enr, lease, portfolio


def test_beats_repeating_the_last_figure(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "odd"):
        p = load_portfolio(spark, f"{data_root}/{folder}")
        error = forecast_error(p, mrr_forecast(p)).first()
        assert error.months == 6 and error.forecast_error < error.repeat_error, folder


def test_later_events_change_nothing(spark, data_root):
    p = load_portfolio(spark, f"{data_root}/sf0.001")
    test = (("2024-07-31", 6),)
    moved = lambda column: F.when(F.col(column) > "2024-07-31", F.date_add(column, 500)).otherwise(F.col(column))
    later = Portfolio(p.properties, p.leases.withColumn("move_out_date", moved("move_out_date")).where("lease_start_date <= '2024-07-31'"),
                      p.enrollments.withColumns({c: moved(c) for c in ("activation_date", "cancellation_date")})
                      .withColumn("monthly_fee", F.when(F.col("enrollment_date") > "2024-07-31", 900).otherwise(F.col("monthly_fee"))))
    assert mrr_forecast(p, test).collect() == mrr_forecast(later, test).collect()


def test_trend_by_hand_and_no_data(spark):
    # 15 from June on, 12 more from December on: 12 more in six months
    p = portfolio(spark, [], [lease("R1", start="2024-01-01")],
                  [enr("E1", "R1", en="2024-06-01", ac="2024-06-02"), enr("E2", "R1", en="2024-12-01", ac="2024-12-02", fee=12)])
    assert [r.mrr for r in mrr_forecast(p, (("2025-01-31", 3),)).collect()] == [29.0, 31.0, 33.0]
    falling = portfolio(spark, [], [lease("R1", start="2024-01-01")], [enr("E1", "R1", en="2024-06-01", ac="2024-06-02", ca="2025-01-02")])
    assert {r.mrr for r in mrr_forecast(falling).collect()} >= {0.0}
    assert [r.mrr for r in mrr_forecast(portfolio(spark)).collect()] == [0.0] * 18
