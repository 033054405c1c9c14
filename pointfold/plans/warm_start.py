"""Warm-start k-means from a stored model, checkpointing progress so an interrupted fit can resume."""

import hashlib

from pyspark.sql import DataFrame

from pointfold.models import Centroids
from pointfold.operators.blocks import packed
from pointfold.operators.iteration import iterate
from pointfold.operators.lloyd import UNTIL_STABLE, Fit, StopRule, assign
from pointfold.operators.points import signature
from pointfold.sources.journal import Journal


def warm_start(
    points: DataFrame,
    model: Centroids,
    checkpoint_path: str,
    rule: StopRule = UNTIL_STABLE,
) -> Fit:
    """Run k-means from the model's centroids, preserving their cluster ids.

    Every iteration is checkpointed to `checkpoint_path`. Calling again with the same path, model
    and points resumes from the last checkpoint and gives the same result as an uninterrupted fit.
    If the points have changed, the fit restarts.
    """
    journal = Journal(points.sparkSession, checkpoint_path)
    model_hash = hashlib.sha256(
        model.ids.tobytes() + model.centres.tobytes()
    ).hexdigest()
    if journal.latest and journal.latest["start"] != model_hash:
        raise ValueError(f"the fit at {checkpoint_path} was started from another model")
    input_signature = points.agg(signature()).first().signature
    fit = (
        Fit.from_record(journal.latest)
        if journal.latest and journal.latest["signature"] == input_signature
        else None
    )
    if fit and rule.is_met(fit):
        return fit
    with packed(points, model.dimension) as blocks:
        if not blocks.groups:
            return Fit.empty(model.dimension)
        for (fit,) in iterate(
            blocks, [fit] if fit else assign(blocks, [(0, model)]), rule
        ):
            journal.commit(
                {**fit.to_record(), "start": model_hash}, signature=input_signature
            )
    return fit
