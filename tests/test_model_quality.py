"""Tests for model ranking quality (ROC AUC) with over 100,000 flights to train on."""

from latebird.queries import training, weather
from tests.support import held_out_auc, sample_dir, values


def test_schedule_model_meets_min_auc_and_weather_features_improve_it(spark):
    scored_pdf = (
        weather.weather_delay_model(spark, sample_dir("sf0.1"))
        .where("role = 'test'")
        .toPandas()
    )
    schedule_auc = held_out_auc(scored_pdf, "schedule_probability")
    assert 0.62 <= schedule_auc < held_out_auc(scored_pdf, "weather_probability")


def test_random_forest_meets_min_auc_on_held_out_flights(spark):
    scored_df = training.train_random_forest(spark, sample_dir("sf0.1")).where(
        "role = 'test'"
    )
    assert held_out_auc(scored_df.toPandas(), "probability") >= 0.62


def test_forward_backtest_meets_min_auc_in_every_quarter(spark):
    aucs = values(training.forward_backtest(spark, sample_dir("sf0.1")), "auc_roc")
    assert len(aucs) >= 7 and min(aucs) >= 0.55
