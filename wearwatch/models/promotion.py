"""Evaluate retrained models against the deployed ones and select the better model for each machine."""

from pyspark.sql import DataFrame

from wearwatch.models.scoring import Scorer
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.schema import DECISION_THRESHOLD


def evaluate_candidates(
    df: DataFrame, candidates: Scorer, deployed: Scorer, keys_df: DataFrame
) -> DataFrame:
    """Return one row per candidate, with both models' error counts on the labelled ``df`` and the promotion outcome.

    Both models score each batch in a single round trip to Python, and only the counts are shuffled.
    """
    scored = candidates.score(
        df,
        ["machine", "label", "features", *deployed.model_columns],
        keys_df,
        name="candidate",
    )
    both_scored = deployed.score(
        scored, ["machine", "label", "candidate"], keys_df, name="deployed"
    )
    predicted_labels = {
        model: f"int({model} > {DECISION_THRESHOLD})"
        for model in ("candidate", "deployed")
    }
    count_exprs = {
        "n_rows": "count(1)",
        "candidate_wrong": "count_if(candidate != label)",
        "deployed_wrong": "count_if(deployed != label)",
        "n_flipped": "count_if(candidate != deployed)",
    }
    counts = aggregate(
        with_columns(both_scored, predicted_labels), ["machine"], count_exprs
    )
    deployed_machines = deployed.models.selectExpr(
        "machine", "true AS has_rival"
    ).distinct()
    machines = (
        candidates.models.select("machine")
        .distinct()
        .join(deployed_machines, "machine", "left")
    )
    outcome = """CASE WHEN n_rows = 0 THEN 'untested'
                      WHEN has_rival IS NULL THEN 'added'
                      WHEN candidate_wrong < deployed_wrong THEN 'replaced'
                      ELSE 'rejected' END"""
    comparison_exprs = {
        name: f"if(has_rival, {name}, NULL)" for name in ("deployed_wrong", "n_flipped")
    }
    results = with_columns(
        machines.join(counts, "machine", "left").fillna(0),
        comparison_exprs | {"outcome": outcome},
    )
    return results.drop("has_rival")


def apply_promotions(
    evaluations: DataFrame, candidates: DataFrame, deployed: DataFrame
) -> DataFrame:
    """Return the deployed models with the promoted candidates upserted by machine."""
    promoted = evaluations.where("outcome IN ('added', 'replaced')")
    return candidates.join(promoted, "machine", "left_semi").unionByName(
        deployed.join(promoted, "machine", "left_anti")
    )
