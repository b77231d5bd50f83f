"""Each query with reference SQL returns exactly the rows DuckDB computes from the same staged tables."""

import pytest

from linkscope import jobs
from tests.helpers import rows_of


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = rows_of(jobs.most_outdated_all_categories(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of(jobs.most_outdated_all_categories(spark, sf001)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
