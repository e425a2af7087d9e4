"""Test that concurrent fits on the same synthetic training set share its bin edges."""

from unittest.mock import Mock

from riskframe.models import training_set
from riskframe.session import map_concurrently
from tests.binned_rows import make_synthetic_training_set


def test_concurrent_fits_compute_quantiles_once(spark, monkeypatch):
    data = make_synthetic_training_set(spark)
    quantiles_spy = Mock(wraps=training_set.exact_quantiles)
    monkeypatch.setattr(training_set, "exact_quantiles", quantiles_spy)
    first, second = map_concurrently(spark, data.number_quantiles, [8, 8])
    assert first is second and quantiles_spy.call_count == 1
