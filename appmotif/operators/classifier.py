"""Predicting an app's rule driver from its embedding (MLlib logistic regression).

This tests the claim that embeddings could refine the rule labels: a
seeded 20% of the labelled apps is held out, a multinomial logistic
regression is trained on the rest with MLlib (distributed gradient
aggregation), and every labelled app gets a prediction.  The hold-out is
chosen by a hash of (seed, id), so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout(key: F.Column, seed: int = 42, test_share: float = 0.2) -> F.Column:
    """True for the seeded test share of rows."""
    buckets = 10_000
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)) < int(test_share * buckets)


def driver_classifier(labelled: DataFrame, seed: int = 42, test_share: float = 0.2,
                      reg: float = 0.01, max_iter: int = 200) -> DataFrame:
    """(OriginalID, rule_driver, predicted_driver, in_test) for every labelled vector."""
    data = labelled.select("OriginalID", F.col("motivational_driver").alias("rule_driver"),
                           array_to_vector("embedding").alias("features"),
                           holdout(F.col("OriginalID"), seed, test_share).alias("in_test"))
    indexer = StringIndexer(inputCol="rule_driver", outputCol="label").fit(data)
    indexed = indexer.transform(data)
    train = indexed.where(~F.col("in_test"))
    model = LogisticRegression(family="multinomial", regParam=reg, maxIter=max_iter).fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_driver",
                         labels=indexer.labels)
    return back.transform(model.transform(indexed)).select(
        "OriginalID", "rule_driver", "predicted_driver", "in_test")
