"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees propose conjunctions such as "many symbols and short lines"; a lasso logistic
regression keeps the few that matter; what is left is one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.scratch import Scratch
from paymart.llm.textstats import STATISTICS, statistics


@dataclass(frozen=True)
class RuleModel:
    """A score of 1 / (1 + exp(-(bias + the weights of the rules that hold)))."""

    bias: float
    rules: tuple[tuple[float, tuple[tuple[str, str, float], ...]], ...]

    def score(self, found: Column) -> Column:
        """The score as an expression over a struct of STATISTICS."""
        total = reduce(lambda a, b: a + b, [F.when(_holds(rule, found.getField), weight).otherwise(0.0) for weight, rule in self.rules], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[tuple[str, str, float], ...], column: Callable[[str], Column] = F.col) -> Column:
    return reduce(and_, [column(n) <= t if sign == "<=" else column(n) > t for n, sign, t in rule])


def _paths(trees: str) -> list[tuple[tuple[str, str, float], ...]]:
    """Every path from a root to a node, from the printed form of a tree ensemble."""
    found, path = {}, []
    for indent, feature, sign, threshold in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", trees, re.M):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), (STATISTICS[int(feature)], sign, float(threshold))))
        found[tuple(sorted(c for _, c in path))] = None
    return list(found)


def fit(labelled: DataFrame, label_col: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.0005) -> RuleModel:
    """Learn rules and weights from rows with STATISTICS and a label of 0 or 1.

    With labels of one kind only, the model has no rules and scores near that label; without
    any, everything scores 0.5.
    """
    n, positive = labelled.agg(F.count("*"), F.coalesce(F.sum(label_col), F.lit(0))).first()
    if positive in (0, n):
        return RuleModel(float(np.log((positive + 1) / (n - positive + 1))), ())
    rows = labelled.select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(
        rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = _paths(forest.toDebugString)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("features")))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple((float(w), r) for w, r in zip(weights, rules, strict=True) if abs(w) > 1e-6))


def learn(docs: DataFrame, labels: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", fit_rows: int = 20_000) -> RuleModel:
    """Rules fitted on about `fit_rows` of the labelled documents, chosen by a hash of their ids.

    `labels` has id_col and a label of 0 or 1; null labels are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(max(1, known.count()))) < fit_rows)
    # `fit_rows` bounds the chosen labels, so they go to the texts and not the other way round.
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    return fit(scratch.write(texts.select("label", statistics(F.col("text")).alias("found")).select("label", "found.*"), "labelled"))


def score(docs: DataFrame, labels: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", fit_rows: int = 20_000) -> DataFrame:
    """The quality score of every document, as (id_col, score), from 0 to 1.

    The rules are learnt as `learn` says; every document's whole text is scored.  Null and
    empty texts are scored as empty ones.
    """
    model = learn(docs, labels, scratch, id_col, text_col, label_col, fit_rows)
    return docs.select(id_col, statistics(F.col(text_col)).alias("found")).select(id_col, model.score(F.col("found")).alias("score"))
