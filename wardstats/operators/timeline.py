"""Charge and discharge statements judged one after another, as of the moment each takes its turn.

Statements run by arrival time, charges before discharges, then by feed number.  A charge insert clashes
with the charges present at its turn, a correction concerns them, and a discharge is judged and billed
against them.  All of this is worked out for whole sets of statements: who holds a key is settled in a few
rounds, and bills are running sums over each stay's events.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.money import charge_total, dec
from wardstats.operators import feeds, table_changes
from wardstats.operators.reports import CHARGE_COLUMNS, distinct_stays
from wardstats.operators.rules import ADMIN_FEE, bill, discharge_code, discharge_reason, latest_and_total
from wardstats.sources.tables import ADM_PRC

MAX_BILL = Decimal("999999.99")
SETTLED = ["feed_seq", "received_at", "adm_no", "adm_discharge", "adm_total_cost", "error_code", "error_reason"]
KEYS = (["adprc_no"], ["adprc_date_time", "adm_no"])  # what no two charges may share


class Judged(NamedTuple):
    """``inserts``: every charge insert as a charge row; ``costs``: every correction's new cost per charge;
    ``refused``: the refused charge statements; ``discharges``: every discharge that names a stay."""

    inserts: DataFrame
    costs: DataFrame
    refused: DataFrame
    discharges: DataFrame


def first_come(inserts: DataFrame) -> DataFrame:
    """The inserts (with a ``moment``) that find their keys free, when each takes its turn.

    An insert that is the first to want all its keys gets them; those that want one of them later are out.
    The rest is settled in the next round, when those that are out stand in nobody's way.  Only inserts that
    share a key with another take part, and every round settles at least the earliest of them."""
    def first(rows: DataFrame) -> DataFrame:
        for i, key in enumerate(KEYS):
            earliest = rows.groupBy(*key).agg(F.min("moment").alias(f"first_{i}"), F.count(F.lit(1)).alias(f"n_{i}"))
            rows = rows.join(earliest, key)
        return rows

    ranked = first(inserts)
    helpers = [f"{name}_{i}" for i in range(len(KEYS)) for name in ("first", "n")]
    settled = ranked.where("n_0 = 1 AND n_1 = 1").drop(*helpers)
    waiting = ranked.where("n_0 > 1 OR n_1 > 1").drop(*helpers).checkpoint()
    while not waiting.isEmpty():
        winners = first(waiting).where("moment = first_0 AND moment = first_1").drop(*helpers).checkpoint()
        settled = settled.unionByName(winners)
        for key in KEYS:
            waiting = waiting.join(winners.select(*key), key, "left_anti")
        waiting = waiting.checkpoint()
    return settled


def judge_statements(charge_feed: DataFrame, discharge_feed: DataFrame, admission: DataFrame, adm_prc: DataFrame,
                     proc_catalog: DataFrame, admin_fee: Decimal = ADMIN_FEE) -> Judged:
    """Every statement of both feeds, judged at its turn against the tables as earlier ones left them."""
    order = feeds.ARRIVAL
    moment = F.struct(*order)
    checked = feeds.judge_inserts(charge_feed, adm_prc, admission, proc_catalog, together=False).withColumn("moment", moment).checkpoint()
    holders = first_come(checked.where(F.col("error_reason").isNull())).select("adprc_no", F.col("moment").alias("held_from"))
    # A number has one holder: the insert itself, or one that came before or after it.
    free = F.col("held_from") == F.col("moment")
    clash = ((F.col("error_reason").isNull() & ~F.coalesce(free, F.lit(False)))
             | ((F.col("error_reason") == "missing_admission") & (F.col("held_from") < F.col("moment"))))
    inserts = (checked.join(holders, "adprc_no", "left")
               .withColumn("error_reason", F.when(clash, "duplicate_key").otherwise(F.col("error_reason")))
               .drop("moment", "held_from").checkpoint())

    # Corrections concern stored charges, and inserted ones from their arrival on.
    present = inserts.where(F.col("error_reason").isNull())
    since = present.select(*CHARGE_COLUMNS, moment.alias("since"))
    stored = adm_prc.select(*CHARGE_COLUMNS).withColumn("since", F.lit(None).cast(since.schema["since"].dataType))
    tables = {"adm_prc": stored.unionByName(since), "proc_catalog": proc_catalog}
    judged = table_changes.judge_updates(feeds.cost_changes(charge_feed), ADM_PRC, tables, order, "since").checkpoint()
    refused_costs = table_changes.refused_changes(judged, ADM_PRC, order)
    costs = table_changes.accepted_changes(judged, refused_costs, ADM_PRC, order)
    earlier = Window.partitionBy("adprc_no", "old").orderBy(*[f"at_{c}" for c in order])
    costs = costs.withColumn("before", F.coalesce(F.lag("adprc_pat_cost").over(earlier), F.col("old.adprc_pat_cost")))
    refused = feeds.refusals(charge_feed, inserts, refused_costs.select("change.*", "error_code", "error_reason"))

    # A stay's events in order: what each adds to the bill, and the procedures that it brings.
    no_time, nothing = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("struct<adm_discharge:timestamp_ntz>")
    added = present.select("adm_no", *order, F.lit(0).alias("turn"), F.coalesce(charge_total(), dec("0.00")).alias("amount"),
                           F.col("adprc_date_time").alias("procedure"), nothing.alias("event"))
    more = F.when(F.col("adprc_items_cost").isNotNull(), F.col("adprc_pat_cost") - F.coalesce("before", dec("0.00")))
    corrected = costs.select("adm_no", *[F.col(f"at_{c}").alias(c) for c in order], F.lit(0).alias("turn"),
                             F.coalesce(more, dec("0.00")).alias("amount"), no_time.alias("procedure"), nothing.alias("event"))
    asked = feeds.distinct_feed(discharge_feed).where(F.col("adm_no").isNotNull()).select(
        "adm_no", *order, F.lit(1).alias("turn"), dec("0.00").alias("amount"), no_time.alias("procedure"),
        F.struct("adm_discharge").alias("event"))
    so_far = (Window.partitionBy("adm_no").orderBy("received_at", "turn", "feed_seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = (added.unionByName(corrected).unionByName(asked)
              .withColumns({"amount": F.sum("amount").over(so_far), "procedure": F.max("procedure").over(so_far)})
              .where(F.col("event").isNotNull()))

    named = discharge_feed.select("adm_no").distinct()
    stays = distinct_stays(admission.join(named, "adm_no", "left_semi")).select("adm_no", "adm_date_time")
    before = latest_and_total(adm_prc.join(named, "adm_no", "left_semi")).select("adm_no", "latest_procedure", "charged")
    known = events.join(stays, "adm_no").join(before, "adm_no", "left").withColumn("adm_discharge", F.col("event.adm_discharge"))
    total: Column = bill(F.coalesce(F.col("charged"), dec("0.00")) + F.col("amount"), admin_fee)
    reason = F.coalesce(discharge_reason(F.col("adm_discharge"), F.col("adm_date_time"), F.greatest("latest_procedure", "procedure")),
                        F.when(total > dec(MAX_BILL), F.lit("total_overflow")))
    discharges = known.withColumns({
        "error_reason": reason, "error_code": discharge_code(reason),
        "adm_total_cost": F.when(reason.isNull(), total.try_cast("decimal(8,2)"))}).select(*SETTLED)
    return Judged(inserts, costs, refused, discharges)
