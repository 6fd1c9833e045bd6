"""Tests for temporary Spark config overrides and concurrent table processing."""

import pytest

from listwright.audit import AuditError, require
from listwright.session import configured, run_concurrently


def test_configured_restores_set_and_unset_keys_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "listwright.trial": "on"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(AuditError), configured(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        require(False, "stop")
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_run_concurrently_preserves_order_and_inherits_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, lambda _: sc.getLocalProperty("spark.jobGroup.id"), "cab"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(job_groups.items()) == [(name, "nightly") for name in "cab"]


def test_run_concurrently_propagates_audit_error(spark):
    with pytest.raises(AuditError, match="second"):
        run_concurrently(
            spark, lambda name: require(name == "first", name), ["first", "second"]
        )
