"""Find event types that frequently co-occur or that tend to precede an alarm."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from watchdesk.functions.coercion import MAX_CODE
from watchdesk.functions.keys import OBJECT_ID
from watchdesk.operators.sequences import with_lag
from watchdesk.plans.star import StarSchema
from watchdesk.runtime import materialize, create_local_dataframe


def frequent_code_sets(
    star: StarSchema, min_alarms: int = 3, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine frequent itemsets of event types, of any size. Support is measured over alarms that have events."""
    codes = (
        star.linked_events()
        .groupBy("alarm_id")
        .agg(collect_set("mess_low").alias("items"))
    )
    baskets = materialize(
        codes.join(star.alarms(), "alarm_id", "left_semi").select("items"), "baskets"
    )
    num_baskets = baskets.count()
    min_count = max(min_alarms, math.ceil(num_baskets * min_share))
    if num_baskets < min_count:
        return create_local_dataframe(
            baskets.sparkSession,
            [],
            "code_set string, set_size int, alarms bigint, support double",
        )

    # FP-growth's threshold is ceil(minSupport * num_baskets); subtracting 0.5 guards against floating-point error.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(baskets).freqItemsets
    )
    return itemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("code_set"),
        size("items").alias("set_size"),
        col("freq").alias("alarms"),
        (col("freq") / num_baskets).alias("support"),
    )


def precursor_scores(star: StarSchema, discount: float = 0.8) -> DataFrame:
    """Score each event type by how soon the same object tends to send an alarm signal after it.

    Alarm signals score 1; any other type scores ``discount`` times the mean score of the next event.
    Spark counts the transitions. Codes are one byte, so the driver solves a linear system of only 256 equations.
    """
    events = star.object_events().select(OBJECT_ID, "dttm", "event_id", "mess_low")
    lagged = with_lag(events, [OBJECT_ID], ["dttm", "event_id"], ["mess_low"])
    transition_counts = (
        lagged.groupBy("previous_mess_low", "mess_low").count().collect()
    )

    num_codes = MAX_CODE + 1
    transitions = np.zeros((num_codes, num_codes), dtype=np.int64)
    for previous_code, code, count in transition_counts:
        if previous_code is not None:
            transitions[previous_code, code] = count
    is_alarm = np.zeros(num_codes, dtype=bool)
    is_alarm[
        [
            row.mess_low
            for row in star.signal_types("is_alarm").filter("is_alarm").collect()
        ]
    ] = True

    outgoing_counts = transitions.sum(axis=1)
    discounted_probs = discount * transitions / np.maximum(outgoing_counts, 1)[:, None]
    discounted_probs[is_alarm] = 0
    scores = np.where(
        is_alarm,
        1.0,
        np.linalg.solve(
            np.eye(num_codes) - discounted_probs, is_alarm.astype(float)
        ).clip(0, 1),
    )

    rows = [
        (code, int(outgoing_counts[code]), float(scores[code]))
        for code in sorted({row.mess_low for row in transition_counts})
    ]
    return create_local_dataframe(
        events.sparkSession, rows, "mess_low smallint, transitions bigint, score double"
    )
