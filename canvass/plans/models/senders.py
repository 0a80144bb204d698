"""Classify the sender behind each source IP in the DMARC reports.

Each record has one of four authentication signals, each typical of one sender class. An
unsupervised mixture model, fitted by expectation-maximisation (EM), learns the class priors and the
signal probabilities per class. This keeps a brief run of failures from marking a server with a long
clean history as a spoofer.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, size, when

from canvass.functions.numbers import total
from canvass.plans.dmarc.compliance import sum_messages_where
from canvass.plans.dmarc.reports import unaligned_passing_domains
from canvass.session import materialize

SENDER_CLASSES = ("authorised", "forwarder", "misconfigured", "forger")

# Initial probability that a sender emits the signal typical of its own class.
_OWN_SIGNAL_SHARE = 0.85
_SIGNAL_COLUMNS = [f"{kind}_signs" for kind in SENDER_CLASSES]


def classify_senders(records: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return the volume, sender class and anomaly score of each source IP.

    `records` is the output of `read_deduplicated_records`, including authentication results.
    `kind` is the most likely class and `confidence` is its posterior probability. `anomaly_score`
    is the negative log-likelihood of the IP's records under the authorised class, in bits per
    record. EM runs until no probability changes by more than `tolerance` in an iteration.
    """
    senders = materialize(
        records.filter("source_ip IS NOT NULL")
        .withColumn("sign", _auth_signal())
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("records"),
            total("messages").alias("messages"),
            sum_messages_where("failed").alias("failed_messages"),
            *(
                count_if(col("sign") == kind).alias(name)
                for kind, name in zip(SENDER_CLASSES, _SIGNAL_COLUMNS)
            ),
        )
    )
    class_priors, signal_probs = _fit_mixture(senders, tolerance)
    anomaly_score = expr(
        f"({_weighted_signal_sum_sql(-np.log2(signal_probs[0]))}) / records"
    )
    confidence = greatest(*SENDER_CLASSES)
    return _with_class_probabilities(senders, class_priors, signal_probs).select(
        "source_ip",
        "records",
        "messages",
        "failed_messages",
        coalesce(
            *(when(col(kind) == confidence, kind) for kind in SENDER_CLASSES)
        ).alias("kind"),
        confidence.alias("confidence"),
        col("forger").alias("forger_probability"),
        anomaly_score.alias("anomaly_score"),
    )


def _auth_signal() -> Column:
    """Map a record's authentication results to the sender class they suggest.

    Forwarding preserves DKIM but breaks SPF. A misconfigured service authenticates with its own,
    unaligned domain.
    """
    return (
        when(col("spf") == "pass", "authorised")
        .when(col("dkim") == "pass", "forwarder")
        .when(size(unaligned_passing_domains()) > 0, "misconfigured")
        .otherwise("forger")
    )


def _fit_mixture(senders: DataFrame, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Fit class priors and per-class signal probabilities. Each EM iteration collects 20 sums."""
    num_classes = len(SENDER_CLASSES)
    initial_probs = np.where(
        np.eye(num_classes),
        _OWN_SIGNAL_SHARE,
        (1 - _OWN_SIGNAL_SHARE) / (num_classes - 1),
    )
    class_priors = np.full(num_classes, 1 / num_classes)
    signal_probs = initial_probs
    sum_exprs = [
        f"coalesce(sum({kind} * {count}), 0)"
        for kind in SENDER_CLASSES
        for count in ["1", *_SIGNAL_COLUMNS]
    ]
    max_change = 1.0
    while max_change > tolerance:
        previous_params = np.append(class_priors, signal_probs)
        expected_counts = (
            _with_class_probabilities(senders, class_priors, signal_probs)
            .selectExpr(*sum_exprs)
            .first()
        )
        class_counts, signal_counts = np.split(
            np.array(expected_counts).reshape(num_classes, -1), [1], axis=1
        )
        # Additive smoothing: one pseudocount per class keeps every probability above zero.
        class_priors = (class_counts[:, 0] + 1) / (class_counts.sum() + num_classes)
        signal_probs = (signal_counts + initial_probs) / (
            signal_counts.sum(axis=1, keepdims=True) + 1
        )
        max_change = np.abs(
            np.append(class_priors, signal_probs) - previous_params
        ).max()
    return class_priors, signal_probs


def _with_class_probabilities(
    senders: DataFrame, class_priors: np.ndarray, signal_probs: np.ndarray
) -> DataFrame:
    """Add a posterior probability column for each sender class."""
    log_joint_exprs = [
        f"{np.log(prior)}D + {_weighted_signal_sum_sql(np.log(probs))} AS {kind}"
        for kind, prior, probs in zip(SENDER_CLASSES, class_priors, signal_probs)
    ]
    scaled_exprs = [
        f"exp({kind} - greatest({', '.join(SENDER_CLASSES)})) AS {kind}"
        for kind in SENDER_CLASSES
    ]
    posterior_exprs = [
        f"{kind} / ({' + '.join(SENDER_CLASSES)}) AS {kind}" for kind in SENDER_CLASSES
    ]
    return (
        senders.selectExpr(*senders.columns, *log_joint_exprs)
        .selectExpr(*senders.columns, *scaled_exprs)
        .selectExpr(*senders.columns, *posterior_exprs)
    )


def _weighted_signal_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight}D * {column}" for weight, column in zip(weights, _SIGNAL_COLUMNS)
    )
