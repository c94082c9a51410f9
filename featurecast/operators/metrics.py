"""Regression metrics and checkpoint selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, group_col: str | None, label_col: str = "label",
                       outcome_col: str = "outcome") -> DataFrame:
    """n, mean squared error and mean absolute error of outcome against label, per group."""
    e = F.col(outcome_col) - F.col(label_col)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")]
    return scored.groupBy(group_col).agg(*aggs) if group_col else scored.agg(*aggs)


def keep_checkpoints(val_losses: list[tuple[int, float | None]],
                     period: int = 2) -> list[tuple[int, float | None, bool, bool]]:
    """(epoch, val_loss, checked, kept) for a run's epochs.

    Every `period`-th epoch is checked; a checked epoch is kept when its loss
    is strictly below that of every earlier checked epoch (the first is kept).
    An epoch without a loss is never kept.
    """
    out, best = [], None
    for epoch, loss in sorted(val_losses, key=lambda x: x[0]):
        checked = epoch % period == 0
        kept = checked and loss is not None and (best is None or loss < best)
        if checked and loss is not None:
            best = loss if best is None else min(best, loss)
        out.append((int(epoch), None if loss is None else float(loss), checked, kept))
    return out


def checkpoint_selection(losses: DataFrame, period: int = 2) -> DataFrame:
    """The same rule over a table of (epoch, val_loss): adds checked and kept.

    The running minimum is over earlier checked epochs only; a run has a few
    epochs, so the window over all of them is small.
    """
    checked = (F.col("epoch") % F.lit(period)) == 0
    w = Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.min(F.when(checked, F.col("val_loss"))).over(w)
    return losses.select("epoch", "val_loss", checked.alias("checked"),
                         (checked & F.col("val_loss").isNotNull() & (prior.isNull() | (F.col("val_loss") < prior))).alias("kept"))
