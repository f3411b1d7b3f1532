"""Tests for return comovement models against dense linear algebra reference results."""

import numpy as np
import pandas as pd
import pytest

from factorloom.models import clusters
from factorloom.models.clusters import cluster_tickers
from factorloom.models.peers import nearest_peers
from factorloom.models.principal import principal_loadings
from factorloom.models.vectors import ReturnVectors
from factorloom.plans import common_sql as sql
from factorloom.plans import models
from factorloom.settings import MAX_MATRIX_CELLS
from tests.support import assert_same_rows, column, frame, run_sql, settings


@pytest.fixture(scope="module")
def returns(market) -> pd.DataFrame:
    """Daily returns with a row per date and a column per ticker."""
    returns_pdf = run_sql(sql.returns(sql.DAILY), market.folder).to_pandas()
    return returns_pdf.pivot(index="date", columns="ticker", values="ret")


@pytest.fixture(scope="module")
def unit(returns) -> pd.DataFrame:
    """Mean-centred, L2-normalized return vectors with a row per eligible ticker."""
    eligible = returns.loc[:, (returns.count() >= 60) & (returns.std() > 1e-9)]
    centred = (eligible - eligible.mean()).fillna(0)
    return (centred / np.linalg.norm(centred, axis=0)).T


def generate_sector_vectors(
    tickers: int, sectors: int, periods: int = 200
) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    rets = rng.standard_normal((sectors, periods))[np.arange(tickers) % sectors]
    rets = rets * rng.uniform(0.4, 0.9, (tickers, 1)) + rng.standard_normal(rets.shape)
    rets /= np.linalg.norm(rets, axis=1, keepdims=True)
    return pd.DataFrame(rets, [f"T{i:04}" for i in range(tickers)])


def stored(spark, vectors: pd.DataFrame) -> ReturnVectors:
    rows = list(zip(vectors.index, vectors.to_numpy()))
    vectors_df = frame(spark, rows, "ticker string, vector array<double>")
    return ReturnVectors(vectors_df, periods=vectors.shape[1])


def check_peer_similarity_gap(peers: pd.DataFrame, vectors: pd.DataFrame) -> float:
    """Validate peer ranks and similarities, and return the mean similarity gap to exact top-k."""
    k = min(5, len(vectors) - 1)
    peers = peers.sort_values(["ticker", "place"])
    assert peers["place"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert not peers.duplicated(["ticker", "peer"]).any()
    assert (peers["ticker"] != peers["peer"]).all()
    assert (peers.groupby("ticker")["similarity"].diff().dropna() <= 0).all()
    left, right = (
        vectors.loc[peers[col_name]].to_numpy() for col_name in ("ticker", "peer")
    )
    np.testing.assert_allclose(
        peers["similarity"], (left * right).sum(axis=1), atol=1e-12
    )
    similarities = vectors.to_numpy() @ vectors.to_numpy().T - 9 * np.eye(len(vectors))
    return np.sort(similarities)[:, -k:].mean() - peers["similarity"].mean()


@pytest.mark.parametrize("cells", [1_000, 1_000_000], ids=["by_products", "by_gram"])
def test_loadings_match_leading_eigenvector(spark, market, unit, cells):
    with settings(spark, {MAX_MATRIX_CELLS: cells}):
        result = (
            models.principal_factor(spark, market.folder).orderBy("ticker").toPandas()
        )
    eigenvalues, eigenvectors = np.linalg.eigh(unit @ unit.T)
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    assert result["ticker"].tolist() == unit.index.tolist()
    assert np.linalg.norm(result["loading"] - leading_eigenvector) < 1e-10
    np.testing.assert_allclose(result["explained_share"], eigenvalues[-1] / len(unit))


def test_peers_are_exact_when_all_tickers_fit_one_block(spark, market, unit):
    peers = models.correlated_peers(spark, market.folder).toPandas()
    assert check_peer_similarity_gap(peers, unit) == pytest.approx(0, abs=1e-12)


def test_blocked_peer_search_approximates_exact_top_k(spark):
    vectors = generate_sector_vectors(tickers=1200, sectors=12)
    vectors.iloc[:400] = vectors.iloc[0].to_numpy()
    peers = nearest_peers(stored(spark, vectors), block_size=100).toPandas()
    assert check_peer_similarity_gap(peers, vectors) < 0.03
    similarities = vectors.to_numpy() @ vectors.to_numpy().T
    top_k_threshold = pd.Series(np.sort(similarities)[:, -6], vectors.index)[
        peers["ticker"]
    ]
    assert (peers["similarity"].to_numpy() >= top_k_threshold - 1e-12).mean() >= 0.9


def test_peer_search_raises_when_tolerance_is_not_met(spark, monkeypatch):
    monkeypatch.setattr("factorloom.models.peers._MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="short"):
        nearest_peers(
            stored(spark, generate_sector_vectors(tickers=600, sectors=2)),
            block_size=50,
        )


def test_small_universe_returns_all_other_tickers_as_peers(spark):
    vectors = generate_sector_vectors(tickers=3, sectors=2)
    assert (
        check_peer_similarity_gap(
            nearest_peers(stored(spark, vectors)).toPandas(), vectors
        )
        < 1e-12
    )
    assert nearest_peers(stored(spark, vectors[:1])).isEmpty()


def compute_lloyd_inertia(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(50):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


def test_clusters_converge_with_inertia_comparable_to_random_init(spark, market, unit):
    result = models.ticker_clusters(spark, market.folder).orderBy("ticker").toPandas()
    points = unit.to_numpy()
    labels = result["cluster"].to_numpy()
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(8)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(result["distance"], assigned_distances, atol=1e-12)
    np.testing.assert_allclose(result["distance"], distances.min(axis=1), atol=1e-6)

    total_inertia = ((points - points.mean(axis=0)) ** 2).sum()
    baseline_inertia = np.median(
        [compute_lloyd_inertia(points, seed) for seed in range(9)]
    )
    assert total_inertia - result["distance"].sum() >= 0.75 * (
        total_inertia - baseline_inertia
    )


def test_clusters_recover_synthetic_sectors_from_small_warm_start(spark, monkeypatch):
    monkeypatch.setattr(clusters, "WARM_START_TICKERS", 100)
    labels = column(
        cluster_tickers(stored(spark, generate_sector_vectors(800, sectors=8))),
        "cluster",
    )
    contingency_table = pd.crosstab(np.arange(800) % 8, np.array(labels))
    assert contingency_table.max().sum() >= 0.99 * 800


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "WARM_START_TICKERS", 20)
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="settle"):
        cluster_tickers(stored(spark, generate_sector_vectors(800, sectors=8)))


def test_clusters_are_independent_of_row_order(spark):
    vectors = generate_sector_vectors(tickers=90, sectors=5)
    assert_same_rows(
        *(cluster_tickers(stored(spark, pdf)) for pdf in (vectors, vectors[::-1]))
    )


def test_cluster_count_does_not_exceed_distinct_vector_count(spark):
    vectors = generate_sector_vectors(tickers=12, sectors=3)
    vectors.iloc[:] = np.tile(vectors[:3], (4, 1))
    labels = column(cluster_tickers(stored(spark, vectors)), "cluster")
    assert sorted(labels[:3]) == [0, 1, 2] and labels == labels[:3] * 4


@pytest.mark.parametrize("model", [principal_loadings, nearest_peers, cluster_tickers])
def test_empty_input_returns_no_rows(spark, model):
    assert model(stored(spark, generate_sector_vectors(tickers=0, sectors=1))).isEmpty()


@pytest.mark.parametrize(
    "cells", [5_000, 1_000_000], ids=["across_tasks", "in_one_task"]
)
def test_risk_parity_equalizes_risk_contributions_within_book(
    spark, market, returns, cells
):
    with settings(spark, {MAX_MATRIX_CELLS: cells}):
        result = models.risk_parity_books(spark, market.folder).toPandas()
    rets = returns.fillna(0)
    latest_sql = (
        "FROM book_positions QUALIFY date = max(date) OVER (PARTITION BY book_id)"
    )
    holdings = run_sql(
        f"SELECT DISTINCT book_id, ticker {latest_sql}", market.folder
    ).to_pandas()
    eligible = holdings[holdings["ticker"].isin(rets.columns[rets.var() > 1e-12])]
    assert sorted(result[["book_id", "ticker"]].values.tolist()) == sorted(
        eligible.values.tolist()
    )
    assert result.groupby("book_id").size().max() * len(rets) > 5_000

    for _, book in result.groupby("book_id"):
        cov = rets[book["ticker"]].cov().to_numpy()
        weights = book["weight"].to_numpy()
        risk_contributions = weights * (
            (0.9 * cov + 0.1 * np.diag(np.diag(cov))) @ weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-9
        )
