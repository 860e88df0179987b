"""Brute-force implementations of the statistics, written independently of the library for use as test oracles."""

import numpy as np
import pandas as pd


def filter_finite(values):
    values = np.asarray(values, dtype=float)
    return values[np.isfinite(values)]


def ks(reference, current):
    reference, current = filter_finite(reference), filter_finite(current)
    if not len(reference) or not len(current):
        return None
    if np.ptp(reference) == np.ptp(current) == 0:
        return 0.0
    return max(
        abs((reference <= x).mean() - (current <= x).mean())
        for x in np.union1d(reference, current)
    )


def psi(reference, current):
    reference, current = np.sort(filter_finite(reference)), filter_finite(current)
    if not len(reference) or not len(current):
        return None
    edges = np.unique(
        np.interp(
            (len(reference) - 1) * np.arange(11) / 10,
            np.arange(len(reference)),
            reference,
        )
    )
    if len(edges) == 1:
        return 0.0
    histograms = [np.histogram(sample, edges)[0] for sample in (reference, current)]
    if not histograms[1].sum():
        return None
    ref_freqs, cur_freqs = (
        np.maximum(counts / counts.sum(), 1e-12) for counts in histograms
    )
    return ((cur_freqs - ref_freqs) * np.log(cur_freqs / ref_freqs)).sum()


def category_distances(reference, current):
    """Return the Jensen-Shannon divergence and total variation distance between two lists of categories."""
    categories = set(reference) | set(current)
    ref_freqs, cur_freqs = (
        np.array([sample.count(category) / len(sample) for category in categories])
        for sample in (reference, current)
    )
    p, q = (
        np.maximum(freqs, 1e-12) / np.maximum(freqs, 1e-12).sum()
        for freqs in (ref_freqs, cur_freqs)
    )
    return (p * np.log(2 * p / (p + q)) + q * np.log(2 * q / (p + q))).sum() / 2, abs(
        ref_freqs - cur_freqs
    ).sum() / 2


def average_precision(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    predicted_positive = scores[None, :] >= scores[labels == 1, None]
    return (
        (predicted_positive & (labels == 1)).sum(axis=1)
        / predicted_positive.sum(axis=1)
    ).mean()


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


def fit_logistic_newton(x, targets, weights, penalty):
    """Fit L2 logistic regression by Newton's method. Return the coefficients, with the unpenalised intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [0])
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ beta)
        hessian = (x.T * (weights * p * (1 - p))) @ x + ridge
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - targets)) + ridge @ beta)
    return beta


def isotonic(labels, scores, query_scores):
    """Fit non-decreasing isotonic regression with the max-min formula and interpolate at ``query_scores``."""
    thresholds = np.unique(scores)
    fitted_values = [
        max(
            min(
                labels[(scores >= low) & (scores <= high)].mean()
                for high in thresholds[i:]
            )
            for low in thresholds[: i + 1]
        )
        for i in range(len(thresholds))
    ]
    return np.interp(query_scores, thresholds, fitted_values)


def build_design_matrix(pdf, preprocessor):
    """Build a design matrix with one column per term from a pandas DataFrame of raw features."""
    hour = pdf["submission_hour"]
    with np.errstate(all="ignore"):
        pdf = pdf.assign(
            log_declared_value=np.log(1 + pdf["declared_value_eur"]),
            is_off_hours=(hour < 6) | (hour >= 22),
        )
    columns = {}
    for term in preprocessor.numeric:
        x = pdf[term.feature].astype(float)
        columns[term.name] = (
            x.where(np.isfinite(x), term.fill_value) - term.center
        ) / term.spread
    for term in preprocessor.categories:
        columns[term.name] = 1.0 * (
            (pdf[term.feature] == term.category)
            | (pdf[term.feature].isna() & term.is_fill)
        )
    return pd.DataFrame(columns)


def contributions(pdf, model):
    design_matrix = build_design_matrix(pdf, model.preprocessor)
    return design_matrix * [model.coefficients[name] for name in design_matrix]


def linear_scores(pdf, model):
    return sigmoid(model.intercept + contributions(pdf, model).sum(axis=1)).to_numpy()
