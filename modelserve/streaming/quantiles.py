"""Each model version's score quantiles, kept up to date on the event stream.

A model's scores are kept as a mergeable sketch of a few kilobytes, whatever their
number.  With ``SKETCH_SIZE`` the share of scores below a quantile is right within about
0.3 percentage points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.streaming.serving import ServingStream, read_state

SKETCH_SIZE = 1000
SKETCH_SCHEMA = "model_id string, n bigint, sketch binary"
QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


class QuantileStream(ServingStream):
    """A serving stream that adds each batch's scores to the sketches of the batch
    before it, so a batch that runs again after a failure counts once."""

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored, shares = self.scored_batch(batch, batch_id, self.current_registry())
        new = scored.where((F.col("status") == "ok") & ~F.isnan("score")).groupBy("model_id").agg(
            F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch")
        )
        before = read_state(self.spark, self.path("state/sketches"), batch_id, SKETCH_SCHEMA)
        sketches = before.unionByName(new).groupBy("model_id").agg(
            F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
        )
        self.write(sketches, "state/sketches", batch_id)
        for share in shares:
            share.destroy()
        self.drop_old_state(batch_id)

    def quantiles(self) -> DataFrame:
        """The figures after the latest batch."""
        return self.latest_state("sketches", SKETCH_SCHEMA).select(
            "model_id", "n",
            *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUANTILES.items()],
        )
