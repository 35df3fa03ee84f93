"""Document quality from the text itself and from the site it was found on.

A logistic model turns the shape of a text into log odds of good quality. Sites then add
what their other documents say: the share of good documents of every host is estimated by
hierarchical empirical Bayes, shrunk towards the global share, and the share of every path
on a host is shrunk towards its host. How hard a level shrinks follows from how much its
groups really differ, so a path with three documents says little and one with a million
says what it measures. A document's own probability is left out of what its site adds to it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import free_name
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage

# Labelled documents the text model is fitted on; they are sampled by a hash of their id.
FIT_ROWS = 20_000
# A document is kept when its probability of good quality reaches this.
KEEP_FROM = 0.5
# Strength of the prior of sites whose shares do not differ more than chance explains.
STRONGEST_PRIOR = 1e6

_UPPER, _DIGIT, _SPACE = range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32)
_STOPS = tuple(b".,;:'\"?-()")
_MARKS = tuple(b"#*$%&|<>{}[]\\^~_=+@/`")
SHAPE = 14


def text_shape(text: str | None) -> np.ndarray:
    """Numbers that describe how a text is written, whatever its language. Null is empty."""
    raw = (text or "").encode("utf-8", "replace")
    size, words = max(len(raw), 1), raw.split()
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line]
    n, distinct = len(words), len(set(words))
    upper, digit, stops, marks = (count[list(c)].sum() / size for c in (_UPPER, _DIGIT, _STOPS, _MARKS))
    variety = math.log(distinct + 1) / math.log(n + 2)
    repeated = 1 - len(set(lines)) / len(lines) if lines else 0.0
    stutter = sum(map(bytes.__eq__, words, words[1:])) / max(n, 1)
    length = len(raw) / max(n, 1)
    return np.array([1.0, upper, min(1.0, 10 * upper), digit, stops, marks, min(1.0, 20 * marks), count[33] / size,
                     min(1.0, 50 * count[33] / size), variety, variety**2, repeated, stutter, min(length, 30.0) / 10])


def fit_logistic(shapes: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty (Newton's method)."""
    weights = np.zeros(shapes.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(shapes @ weights, -30, 30)))
        slope = shapes.T @ (good - p) - penalty * weights
        curve = (shapes * (p * (1 - p))[:, None]).T @ shapes + penalty * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights += move
        if np.abs(move).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class SiteQuality:
    """A fitted model: the text model and the table of site figures."""

    evidence: Callable[[Column], Column]
    sites: DataFrame
    host: Column
    path: Column

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` with the columns ``evidence``, ``site_log_odds`` and ``quality``.

        ``docs`` are taken to be among the documents the sites were fitted on. A null text is
        judged as an empty one, repeated rows are judged alike, and an unknown site adds
        nothing. Columns of ``docs`` with the new names give way to the new ones.
        """
        scored, figures = self._figures(docs, text_column)
        own = [c for c in docs.columns if c.lower() not in figures]
        return scored.select(*own, *(figure.alias(name) for name, figure in figures.items()))

    def keep_good(self, docs: DataFrame, text_column: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
        """Rows of ``docs`` whose probability of good quality is at least ``keep_from``, unchanged (see :meth:`score`)."""
        scored, figures = self._figures(docs, text_column)
        return scored.filter(figures["quality"] >= keep_from).select(*docs.columns)

    def _figures(self, docs: DataFrame, text_column: str) -> tuple[DataFrame, dict[str, Column]]:
        """``docs`` with helper columns of unused names, and the figures to read from them."""
        host, path, text, site = (free_name(docs, n) for n in ("site_host", "site_path", "text_odds", "site_odds"))
        sites, _ = broadcast_if_small(self.sites.toDF(host, path, site))
        keyed = docs.withColumns({text: self.evidence(F.col(text_column)), host: self.host, path: self.path})
        evidence = F.col(text)
        odds = F.coalesce(odds_from_others(F.col(site), 1 / (1 + F.exp(-evidence))), F.lit(0.0))
        return keyed.join(sites, [host, path], "left"), {
            "evidence": evidence, "site_log_odds": odds, "quality": 1 / (1 + F.exp(-(evidence + odds)))}


def text_evidence(weights: np.ndarray) -> Callable[[Column], Column]:
    """Column function: log odds that a text is of good quality."""

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        shapes = np.array([text_shape(t) for t in texts]).reshape(-1, SHAPE)
        return pd.Series(np.clip(shapes @ weights, -20, 20))

    return evidence


def fit_text_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_column: str = "doc_id",
                   text_column: str = "text") -> np.ndarray:
    """Fit the text model on at most about ``fit_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null are left
    out. Without labels of both kinds there is nothing to learn, and every text gets the
    same log odds of zero.
    """
    known = labels.filter("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("good"))
    share = min(1.0, fit_rows / max(known.count(), 1))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("array<double>")
    def shape(texts: pd.Series) -> pd.Series:
        return texts.map(text_shape)

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "doc_id")
    rows = texts.select(shape("text").alias("shape"), "good").toPandas()
    if rows.good.nunique() < 2:
        return np.zeros(SHAPE)
    return fit_logistic(np.stack(rows["shape"].to_numpy()), rows.good.to_numpy())


def _prior_strength(groups: DataFrame, share: Column, expected: Column) -> float:
    """Documents that the prior of a level counts for, by the method of moments.

    ``groups`` has ``n`` documents and ``good`` expected good ones; ``expected`` is the
    share one level up. What groups differ beyond chance is their true spread.
    """
    noise = expected * (1 - expected) / F.col("n")
    spread = (share - expected) ** 2 - noise
    found = groups.agg((F.sum(F.col("n") * spread) / F.sum("n")).alias("spread"),
                       (F.sum(F.col("n") * expected * (1 - expected)) / F.sum("n")).alias("chance")).first()
    if not found.spread or found.spread <= 0:
        return STRONGEST_PRIOR
    return float(min(max(found.chance / found.spread - 1, 1.0), STRONGEST_PRIOR))


def site_figures(scored: DataFrame) -> DataFrame:
    """What is known of each path: ``site_host``, ``site_path`` and ``site``, a struct of sums and priors.

    ``scored`` has the two site columns and ``p``, the probability from the text alone.
    Rows are summed per path before anything is shuffled, so a site of any size is cheap.
    """
    paths = cut_lineage(scored.groupBy("site_host", "site_path").agg(F.count("*").alias("n"), F.sum("p").alias("good")))
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit(min(max((total.good or 0.0) / (total.n or 1), 1e-6), 1 - 1e-6))
    share = F.col("good") / F.col("n")
    hosts = paths.groupBy("site_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host_prior = _prior_strength(hosts, share, overall)
    hosts = hosts.select("site_host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    paths = paths.join(hosts, "site_host")
    host_share = (F.col("host_good") + host_prior * overall) / (F.col("host_n") + host_prior)
    path_prior = _prior_strength(paths, share, host_share)
    return cut_lineage(paths.select("site_host", "site_path", F.struct(
        "n", "good", "host_n", "host_good", overall.alias("overall"), F.lit(host_prior).alias("host_prior"), F.lit(path_prior).alias("path_prior")).alias("site")))


def odds_from_others(site: Column, p: Column) -> Column:
    """Log odds that the other documents of a site add to one of probability ``p``."""
    host = (site["host_good"] - p + site["host_prior"] * site["overall"]) / (site["host_n"] - 1 + site["host_prior"])
    share = (site["good"] - p + site["path_prior"] * host) / (site["n"] - 1 + site["path_prior"])
    share = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(share / (1 - share)) - F.log(site["overall"] / (1 - site["overall"]))


def fit_site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, fit_rows: int = FIT_ROWS,
                     id_column: str = "doc_id", text_column: str = "text") -> SiteQuality:
    """Fit the text model on labelled documents and the site shares on all documents.

    Documents without a host or path share one nameless site, null texts count as empty and
    repeated rows count each. Without documents, no site adds anything.
    """
    evidence = text_evidence(fit_text_model(docs, labels, fit_rows, id_column, text_column))
    host, path = F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))
    scored = docs.select(host.alias("site_host"), path.alias("site_path"), (1 / (1 + F.exp(-evidence(F.col(text_column))))).alias("p"))
    return SiteQuality(evidence, site_figures(scored), host, path)
