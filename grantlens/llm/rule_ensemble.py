"""Document quality from a sparse ensemble of rules over text statistics.

A forest of shallow trees is fitted to a bounded labelled sample.  Every path in
it becomes a rule, a conjunction of thresholds; a lasso logistic regression keeps
the few rules that matter, and those are compiled into Spark column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.samples import labelled

Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, by name; an empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    counts = {"words": count("[^ \\t-\\r]+"), "letters": F.length(text), "capitals": count("\\p{Lu}"),
              "symbols": count("[#*$%&<>]"), "bars": count("\\|"), "shouts": count("!"), "digits": count("[0-9]"),
              "stops": count("[.?!;:](?=[ \\n]|$)"), "lines": count("[^\\n]+")}
    return counts


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("words"), F.lit(1))
    ratios = {name + "_per_word": F.col(name) / words
              for name in ("letters", "capitals", "symbols", "bars", "shouts", "digits", "stops", "lines")}
    return {"words": F.col("words").cast("double")} | ratios


def tree_rules(described: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path of a forest's description as a tuple of (statistic, comparison, threshold)."""
    rules, path = set(), []
    for line in described.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(dict.fromkeys(c for _, c in path)))
    return rules


def _holds(rule: tuple[Condition, ...]) -> Column:
    tests = [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule]
    return reduce(lambda a, b: a & b, tests).cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the column of the probability of a good text."""

    weights: dict[tuple[Condition, ...], float]
    intercept: float

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, (_holds(r) * w for r, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of each text."""
    counts = statistics(F.col(text_col))
    counted = docs.select(F.col(id_col).alias("doc_id"), *(c.alias(n) for n, c in counts.items()))
    return counted.select("doc_id", *(c.alias(n) for n, c in _ratios().items()))


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000, trees: int = 12,
              depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit the ensemble to at most ``per_class`` training documents of each label value.

    With labels of fewer than two classes every text scores the share of good ones
    (0.5 without labels).
    """
    spark = docs.sparkSession
    chosen = labelled(labels, label, per_class)
    # At most two classes of ``per_class`` ids: always small enough to broadcast.
    sample = with_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")) \
        .join(F.broadcast(chosen), "doc_id")
    names = list(_ratios())
    rows = sorted(map(tuple, sample.select(F.col("label").cast("double"), *names).collect()))
    if len({r[0] for r in rows}) < 2:
        return RuleEnsemble({}, 30.0 * (2 * rows[0][0] - 1) if rows else 0.0)
    frame = spark.createDataFrame(rows, ["label", *names]).coalesce(2)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(
        frame.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = sorted(tree_rules(forest.toDebugString, names))
    table = frame.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(table)
    weights = {r: float(w) for r, w in zip(rules, model.coefficients) if abs(w) > 1e-6}
    return RuleEnsemble(weights, float(model.intercept))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every whole text; null and empty texts are scored by their zero statistics.

    Repeated rows are scored each; an empty table gives no rows; other columns are
    ignored.
    """
    return with_statistics(docs, id_col, text_col).select("doc_id", ensemble.score().alias("score"))
