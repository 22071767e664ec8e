"""Learned segments and the purchase forecast: the properties that every result must have."""

import os
from datetime import datetime

import numpy as np
import pytest

from custlens.operators import segments
from custlens.plans import rfm_jobs

TRADES = "trade_id BIGINT, user_id BIGINT, pay_time STRING, amount DOUBLE, ingest_time TIMESTAMP"


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_segments_are_compact(spark, data_dir, tables):
    got = rfm_jobs.rfm_learned_segments(spark, os.path.join(data_dir, tables)).toPandas()
    points = np.log1p(got[["recency", "frequency", "monetary"]].astype(float).clip(lower=0)).to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    groups = got.segment.to_numpy()
    assert sorted(set(groups)) == list(range(1, 9)) and got.user_id.is_unique
    assert list(got.groupby("segment").monetary.mean().sort_values(ascending=False).index) == list(range(1, 9))
    centres = np.array([points[groups == k].mean(0) for k in range(1, 9)])
    off = ((points[:, None] - centres) ** 2).sum(2)
    assert (off.argmin(1) == groups - 1).mean() >= 0.95
    assert off[np.arange(len(off)), groups - 1].sum() <= 0.25 * (points**2).sum()


def test_empty_groups_restart(spark):
    """Made-up points around two places, far from two of the four starts."""
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(p, 0.5, size=(60, 2)) for p in (5.0, -4.0)])
    rows = spark.createDataFrame([(p.tolist(),) for p in points], "point ARRAY<DOUBLE>")
    centres = np.array(segments.group_alike(rows, 2))
    groups = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    assert sorted(set(groups)) == [0, 1, 2, 3]
    assert all(np.abs(points[groups == k].mean(0) - centres[k]).max() <= 0.05 for k in range(4))


def test_fewer_customers_than_groups(spark):
    rows = spark.createDataFrame([(1, 5, 1, 10.0), (2, 5, 1, 10.0), (3, 90, 4, 2.0)], "user_id INT, recency INT, frequency BIGINT, monetary DOUBLE")
    got = {r.user_id: r.segment for r in segments.learned_segments(rows, ("recency", "frequency", "monetary"), "monetary").collect()}
    assert got == {1: 1, 2: 1, 3: 2}


def ranking(score, paid):
    """Of one payer and one non-payer taken at random, how often the payer has the higher score."""
    yes, no = score[paid][:, None], score[~paid]
    return ((yes > no) + (yes == no) / 2).mean()


def test_forecast_ranks_payers(spark, sf001):
    got = rfm_jobs.purchase_forecast_job(spark, sf001).toPandas()
    known = rfm_jobs.payments_known_at(spark.read.parquet(f"{sf001}/trades.parquet"), "2024-03-01").where("pay_time < '2024-03-01'")
    counts = known.groupBy("user_id").count().toPandas().set_index("user_id")["count"]
    assert set(got.user_id) == set(counts.index) and got.user_id.is_unique and got.score.between(0, 1).all()
    paid = got.paid.to_numpy()
    assert ranking(got.score.to_numpy(), paid) >= ranking(counts.loc[got.user_id].to_numpy(), paid) - 0.05


def test_what_is_not_known_yet_changes_no_score(spark, sf0001, tmp_path):
    trades = spark.read.parquet(f"{sf0001}/trades.parquet")
    late = spark.createDataFrame([(1, 1, "2024-2-3", 5.0, datetime(2024, 3, 1)), (10**12, 4, "2023-12-30", 9.0, datetime(2024, 3, 9))], TRADES)
    roots = [str(tmp_path / name) for name in ("known", "all")]
    trades.where("ingest_time < '2024-03-01'").write.parquet(f"{roots[0]}/trades.parquet")
    trades.unionByName(late).write.parquet(f"{roots[1]}/trades.parquet")
    known, everything = ({r.user_id: r.score for r in rfm_jobs.purchase_forecast_job(spark, root).collect()} for root in roots)
    assert known == pytest.approx(everything, abs=1e-9)


def test_forecast_without_a_past(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, 1, "2024-2-3", None, datetime(2024, 2, 4))])):
        spark.createDataFrame(rows, TRADES).write.parquet(f"{tmp_path}/{name}/trades.parquet")
        assert rfm_jobs.purchase_forecast_job(spark, str(tmp_path / name)).count() == len(rows)
