from __future__ import annotations

import os
import random
from datetime import date

import pytest
from tapcast.models.registry import ModelRegistry
from tapcast.plans.preparation import prepare_initial, materialize_train_test
from tapcast.sources.lease import LeaseHeldError, exclusive_run
from tests.support import stop


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, f"{tmp_path}/models")


def test_lease_prevents_concurrent_runs(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path)), pytest.raises(
        LeaseHeldError
    ), exclusive_run(spark, str(tmp_path)):
        pass
    assert os.listdir(tmp_path) == []


def test_stale_lease_from_killed_run_expires(spark, tmp_path):
    (tmp_path / "run-killed").touch()
    os.utime(tmp_path / "run-killed", (0, 0))
    with exclusive_run(spark, str(tmp_path)):
        assert (tmp_path / "run-killed").exists()
