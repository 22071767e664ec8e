"""Results do not depend on how Spark partitions the work."""

import pytest

from custlens.plans import funnel_jobs, rfm_jobs
from tests.conftest import rows_of


@pytest.mark.parametrize(
    "query",
    [rfm_jobs.rfm_value_groups, funnel_jobs.shortest_conversion_chain, funnel_jobs.cohort_funnel_job, rfm_jobs.rfm_segment_counts_report],
    ids=lambda q: q.__name__,
)
def test_same_result_for_any_shuffle_partitions(spark, data_dir, query):
    root = f"{data_dir}/odd"
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            df = query(spark, root)
            results.append(rows_of(df.toPandas(), df.columns))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]
