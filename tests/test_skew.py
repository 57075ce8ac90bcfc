"""A single account holding a third of the cards, with adaptive skew handling tuned to
react at this size: the card-to-account join is split instead of leaving the account's
rows in one task, and every card is still returned."""

import datetime as dt
import re
from decimal import Decimal as D

from paymart.operators import facts, marts
from paymart.operators.dimensions import dim_smb
from paymart.sources.schemas import RAW_SCHEMAS


def test_hot_account_join_is_split(spark):
    t0 = dt.datetime(2025, 6, 1, 9, 0)
    events = []
    for card in range(3000):
        smb = "hot" if card % 3 == 0 else f"s{card % 200}"
        for step, kind in enumerate(("vc_issued", "captured")):
            events.append((f"e{card}_{step}", f"i{card}", smb, f"c{card}", kind,
                           t0 + dt.timedelta(minutes=card + step * 30), D("10.00"),
                           D("0.2500") if kind == "captured" else None, None, None))
    smbs = [("hot", "Hot", "retail", "co", t0, t0, None, "large")]
    smbs += [(f"s{i}", "n", "services", "ca", t0, t0, None, "small") for i in range(200)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ev = spark.createDataFrame(events, RAW_SCHEMAS["raw_payment_events"])
        dim = dim_smb(spark.createDataFrame(smbs, RAW_SCHEMAS["raw_smbs"]),
                      spark.createDataFrame([], RAW_SCHEMAS["raw_acquisitions"]), today="2026-03-31")
        cards = marts.card_network_assign(facts.fct_payment_lifecycle(ev), dim)
        rows = cards.collect()
        assert len(rows) == 3000 and sum(r.smb_id == "hot" for r in rows) == 1000
        assert len({r.virtual_card_id for r in rows}) == 3000
        plan = cards._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SortMergeJoin\(skew=true\) \[smb_id#\d+\]", plan)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
