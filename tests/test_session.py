"""Tests that the shuffle partition count scales with input size unless set explicitly on the session."""

import pytest

from wattfold.session import MAX_PARTITIONS, lend_settings, shuffle_settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(
    ("stored_bytes", "partitions"), [(0, 8), (2**30 + 1, 65), (10**14, MAX_PARTITIONS)]
)
def test_shuffle_partitions_scale_with_input_size(stored_bytes, partitions):
    assert shuffle_settings(stored_bytes, cores=8) == {
        SHUFFLE_PARTITIONS_KEY: str(partitions)
    }


def test_explicit_session_setting_is_not_overridden(spark, configure):
    configure({SHUFFLE_PARTITIONS_KEY: "5"})
    with lend_settings(spark, shuffle_settings(2**40, cores=8)):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "5"
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "5"
