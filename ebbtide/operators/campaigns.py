"""Target selection for retention campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from ebbtide.functions.numbers import ceil_fraction, finite_or_null
from ebbtide.operators.ordering import with_global_row_number
from ebbtide.schemas import KEY

CAMPAIGN_TARGET_FRACTION = 0.05


def value_at_risk(
    scored_df: DataFrame, share: float = CAMPAIGN_TARGET_FRACTION
) -> DataFrame:
    """Compute each player's value at risk as maximum score times maximum spend.

    Exactly the top ``share`` of players, rounded up, is flagged as ``in_campaign``.
    """
    players = (
        scored_df.groupBy(KEY)
        .agg(
            expr(
                f"greatest(max({finite_or_null('donate_total')}), 0D) AS donate_total"
            ),
            F.max("score").alias("score"),
        )
        .selectExpr("*", "score * donate_total AS value_at_risk")
    )
    return with_global_row_number(players, desc("value_at_risk"), KEY).selectExpr(
        *players.columns, f"position <= {ceil_fraction('total', share)} AS in_campaign"
    )
