"""Daily dues, waterfall, FIFO ageing and days past due for every loan day, all loans at once.

The bookkeeping this reproduces is a day-by-day state machine per loan. It is evaluated here
without a loop, with windows over the loan's days:

* **Balances** are running sums of the per-day ledger sums.
* **Penalty bucket** ``P = min(P' + charges - waiver, D)`` from 0 equals
  ``S + min(0, running_min(D - S))`` with ``S`` the running sum of ``charges - waiver``.
* **Deferred bucket** ``E`` obeys the same recurrence, restarted at 0 on every day with an
  end-of-month moratorium transaction; the restart is a window partition.
* **Instalment bucket** ``A = min(I' + inst, D - P - E)`` with ``I = A`` when positive and an
  instalment component exists, else 0. Once components exist and ``A`` never turns negative
  the floor is inactive and the same closed form holds; the days of loans where it would turn
  negative (instalment reversals larger than what is due) are folded exactly, once for each loan.
* **FIFO ageing** is a threshold as-of lookup: with ``T`` the total of components so far and
  the covered amount ``I``, the oldest covered component is the one whose cumulative span
  contains ``T - I``. Components and days are merged in one sort per loan.
* **Days past due** is a difference of two running counts of non-moratorium days.

The whole chain shuffles the per-day ledger sums once by loan; every later window reuses
that partitioning (the FIFO merge only re-sorts). The per-loan windows hold one row per day
of the loan's life, bounded by the calendar; monthly results use a sparse spine of posting
days and month boundaries only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake import LEDGER_AS_OF
from lendlake.functions.money import from_cents
from lendlake.plans.loans.calendar import loan_days, spine_parts, with_bounds
from lendlake.plans.loans.ledger import CHARGE_MEASURES, DAY_COLUMNS, clean_ledger, ledger_days
from lendlake.sources.tables import read_table

D22 = T.DecimalType(22, 2)

# Deferred dues follow the due dates of moratorium legs.
DUES_COLUMNS = (*DAY_COLUMNS, "due_date")
D38 = T.DecimalType(38, 2)

DAY_MEASURES = ("inst", "inst_interest", "inst_principal", "waiver", "dues", "dues_legacy",
                "principal") + CHARGE_MEASURES


def _w(*extra: str):
    return Window.partitionBy("sublan_id", *extra).orderBy("obs_date")


def _run(*extra: str):
    return _w(*extra).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cents(c: Column) -> Column:
    """Internal money columns are long cents."""
    return c.cast("long")


def _zero() -> Column:
    return F.lit(0).cast("long")


def dense_days(days: DataFrame, as_of: date = LEDGER_AS_OF, sparse: bool = False) -> DataFrame:
    """Every day of every loan's life with that day's ledger sums and moratorium markers.

    Posting days are shuffled once by loan. Each posting day then expands into itself plus the
    quiet days up to the next posting day (or the loan's last day), so the day spine is
    generated in place without a join or a second shuffle.

    With ``sparse`` only the days a monthly result can depend on are generated: posting days,
    the first, second and last day of each month and the loan's last day. On a quiet day every bucket keeps
    yesterday's value (no charges, billing, payments or deferrals move it), so monthly
    openings, closings, grace values and knocked-off sums are unchanged, at a fraction of
    the rows. Days past due count calendar days arithmetically and do not need quiet days.
    """
    b = with_bounds(days, as_of).withColumn("last_day", F.greatest("first_date", "horizon"))
    b = b.filter(F.col("entry_date") <= F.col("last_day"))
    nxt = F.lead("entry_date", 1).over(Window.partitionBy("sublan_id").orderBy("entry_date"))
    b = b.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col("last_day")))
    b = b.withColumn("mor_interest", F.when(F.col("entry_date") <= F.col("horizon"),
                                            F.col("moratorium_interest")).otherwise(F.lit(0)))
    if sparse:
        months = F.sequence(F.trunc("entry_date", "month"), F.trunc("_until", "month"), F.expr("interval 1 month"))
        special = F.concat(F.flatten(F.transform(months, lambda m: F.array(m, F.date_add(m, 1), F.last_day(m)))),
                           F.array(F.col("last_day")))
        later = F.filter(special, lambda c: (c > F.col("entry_date")) & (c <= F.col("_until")))
        dates = F.array_sort(F.array_distinct(F.concat(F.array(F.col("entry_date")), later)))
    else:
        dates = F.sequence("entry_date", "_until")
    gen = b.select("*", F.posexplode(dates).alias("_pos", "obs_date"))
    posting = F.col("_pos") == 0
    gen = gen.select(
        "sublan_id", "obs_date", "first_date", "last_day",
        *[F.when(posting, F.col(m)).otherwise(_zero()).alias(m) for m in DAY_MEASURES],
        F.when(posting, F.col("eom_day")).otherwise(F.lit(0)).alias("eom_day"),
        F.when(posting, F.col("mor_interest")).otherwise(F.lit(0)).alias("mor_interest"),
        F.array_contains("eom_months", F.trunc("obs_date", "month")).cast("int").alias("eom_due"),
    )
    month_w = Window.partitionBy("sublan_id", "obs_month")
    gen = (
        gen.withColumn("obs_month", F.date_format("obs_date", "yyyyMM"))
        .withColumn("moratorium_month",
                    F.greatest(F.max("mor_interest").over(month_w), F.col("eom_due")).cast("int"))
        .withColumn("day_num", (F.datediff("obs_date", "first_date") + 1).cast("int"))
    )
    # Non-moratorium days of the spine up to each day: whole earlier months plus this month so far.
    month_start = F.greatest(F.trunc("obs_date", "month"), F.col("first_date"))
    month_end = F.least(F.last_day("obs_date"), F.col("last_day"))
    open_month = F.col("moratorium_month") == 0
    gen = gen.withColumns({
        "_month_days": F.when(open_month, F.datediff(month_end, month_start) + 1).otherwise(F.lit(0)),
        "_within": F.when(open_month, F.datediff("obs_date", month_start) + 1).otherwise(F.lit(0)),
        "_month_last": F.coalesce(F.lead("obs_month", 1).over(_w()) != F.col("obs_month"), F.lit(True)),
    })
    closed_months = F.when(F.col("_month_last"), F.col("_month_days")).otherwise(F.lit(0))
    return gen.withColumn("_n", (F.sum(closed_months).over(_run()) - closed_months + F.col("_within")).cast("long"))


def postings(d: DataFrame) -> DataFrame:
    """Step 1: the day's instalment split, deferral, charges and waiver."""
    billed = F.col("inst") != 0
    deferring = (F.col("moratorium_month") == 1) & (F.col("inst") > 0)
    charges = sum((F.col(m) for m in CHARGE_MEASURES[1:]), F.col(CHARGE_MEASURES[0]))
    return d.withColumns({
        "p_principal": F.when(billed & ~deferring, F.col("inst_principal")).otherwise(_zero()),
        "p_interest": F.when(billed & ~deferring, F.col("inst_interest")).otherwise(_zero()),
        "p_deferred": F.when(deferring, F.col("inst")).otherwise(_zero()),
        "p_inst": F.when(deferring, _zero()).otherwise(F.col("inst")),
        "p_charges": charges,
        "p_waiver": F.col("waiver"),
    })


def balances(d: DataFrame, dues_measure: str = "dues", use_waiver: bool = True) -> DataFrame:
    """Step 2, and every running total later steps need, in one window pass over the days.

    Closing dues and principal, the running sum behind the penalty bucket, the moratorium
    restart groups, whether an instalment component exists yet, component totals, the count
    of non-moratorium days and the newest component day only depend on the postings, so they
    share one sort and one window operator.
    """
    added = F.col("p_charges") - F.col("p_waiver") if use_waiver else F.col("p_charges")
    pos_p = F.when(F.col("p_principal") > 0, F.col("p_principal")).otherwise(_zero())
    pos_i = F.when(F.col("p_interest") > 0, F.col("p_interest")).otherwise(_zero())
    d = d.withColumns({"_pp": pos_p, "_pi": pos_i})
    comp_day = (F.col("_pp") > 0) | (F.col("_pi") > 0)
    r = _run()
    return d.withColumns({
        "closing_dues_account": F.sum(dues_measure).over(r),
        "closing_principal": F.sum("principal").over(r),
        "_s": F.sum(added).over(r),
        "_grp": F.sum("eom_day").over(r),
        "_comp": F.max(F.when(comp_day, 1).otherwise(0)).over(r),
        "_tp": F.sum("_pp").over(r),
        "_ti": F.sum("_pi").over(r),
        "_newest_day": F.last(F.when(comp_day, F.col("obs_date")), ignorenulls=True).over(r),
        "_newest_interest": F.last(F.when(comp_day, F.col("_pi") > 0), ignorenulls=True).over(r),
    })


def waterfall(d: DataFrame, use_waiver: bool = True) -> DataFrame:
    """Step 3: penalty, deferred and instalment buckets by the closed forms above."""
    dues = F.col("closing_dues_account")
    comp_day = (F.col("_pp") > 0) | (F.col("_pi") > 0)
    d = d.withColumns({
        "closing_penalty_dues": F.col("_s") + F.least(F.lit(0), F.min(dues - F.col("_s")).over(_run())),
        "_newest_n": F.last(F.when(comp_day, F.col("_n")), ignorenulls=True).over(_run()),
    })
    eom = F.col("eom_day") == 1
    d = d.withColumn("_se", F.sum(F.when(eom, _zero()).otherwise(F.col("p_deferred"))).over(_run("_grp")))
    cap_e = dues - F.col("closing_penalty_dues")
    d = d.withColumn("closing_eom_adjustment", F.when(eom, _zero()).otherwise(
        F.col("_se") + F.least(F.lit(0), F.min(F.when(~eom, cap_e - F.col("_se"))).over(_run("_grp")))))
    d = d.withColumn("_cap", dues - F.col("closing_penalty_dues") - F.col("closing_eom_adjustment"))
    d = d.withColumn("_si", F.sum("p_inst").over(_run("_comp")))
    d = d.withColumn("_x", F.col("_si") + F.least(F.lit(0), F.min(F.col("_cap") - F.col("_si")).over(_run("_comp"))))
    d = d.withColumn("closing_instalment",
                     F.when((F.col("_comp") == 1) & (F.col("_x") > 0), F.col("_x")).otherwise(_zero()))
    d = d.withColumn("_fold", F.max(F.when((F.col("_comp") == 1) & (F.col("_x") < 0), 1).otherwise(0))
                     .over(Window.partitionBy("sublan_id")))
    return exact_instalment(d)


def exact_instalment(d: DataFrame) -> DataFrame:
    """The instalment bucket day by day, for loans where the closed form's floor would bind.

    Such a loan's days are folded once, on its last day, into the list of its buckets, from which
    every day takes its own. Other loans collect nothing.
    """
    step = F.struct(F.col("p_inst").alias("inst"), F.col("_cap").alias("cap"), F.col("_comp").alias("comp"))
    d = d.withColumns({
        "_days": F.collect_list(F.when(F.col("_fold") == 1, step)).over(_run()),
        "_day": F.row_number().over(_w()),
        "_last": F.lead("obs_date", 1).over(_w()).isNull(),
    })

    def next_bucket(buckets, x):
        a = F.least(F.element_at(buckets, -1) + x["inst"], x["cap"])
        return F.array_append(buckets, F.when((a > 0) & (x["comp"] == 1), a).otherwise(_zero()))

    folded = F.aggregate("_days", F.array(_zero()), next_bucket)
    d = d.withColumn("_buckets", F.when(F.col("_last") & (F.col("_fold") == 1), folded)).drop("_days")
    d = d.withColumn("_buckets", F.max("_buckets").over(Window.partitionBy("sublan_id")))
    return d.withColumn("closing_instalment", F.when(F.col("_fold") == 1, F.get("_buckets", F.col("_day")))
                        .otherwise(F.col("closing_instalment"))).drop("_buckets", "_day", "_last")


def fifo(d: DataFrame) -> DataFrame:
    """Steps 4-5: covered principal and interest, the oldest covered due day and DPD."""
    d = d.withColumn("_t", F.col("_tp") + F.col("_ti"))

    # Components (principal before interest of each day) and days are merged in one sort by
    # value per loan: each day finds the component whose cumulative span holds T - I.
    t_before = F.col("_t") - F.col("_pp") - F.col("_pi")
    comp_p = F.struct(F.col("obs_date").alias("day"), F.col("_n").alias("n"), F.lit(False).alias("is_interest"),
                      _cents(t_before).alias("start"), _cents(F.col("_tp") - F.col("_pp")).alias("pp"),
                      _cents(F.col("_ti") - F.col("_pi")).alias("ip"))
    comp_i = F.struct(F.col("obs_date").alias("day"), F.col("_n").alias("n"), F.lit(True).alias("is_interest"),
                      _cents(t_before + F.col("_pp")).alias("start"), _cents(F.col("_tp")).alias("pp"),
                      _cents(F.col("_ti") - F.col("_pi")).alias("ip"))
    inst = F.col("closing_instalment")
    lookup = F.when((inst > 0) & (inst <= F.col("_t")), _cents(F.col("_t") - inst))
    rows = F.filter(F.array(
        F.struct(F.lit(1).alias("kind"), lookup.alias("key"), F.when(F.lit(False), comp_p).alias("c")),
        F.struct(F.lit(0).alias("kind"), _cents(t_before).alias("key"),
                 F.when(F.col("_pp") > 0, comp_p).alias("c")),
        F.struct(F.lit(0).alias("kind"), _cents(t_before + F.col("_pp")).alias("key"),
                 F.when(F.col("_pi") > 0, comp_i).alias("c")),
    ), lambda r: (r["kind"] == 1) | r["c"].isNotNull())
    merged = d.select("*", F.explode(rows).alias("_r")).select(
        "*", F.col("_r.kind").alias("_kind"), F.col("_r.key").alias("_key"), F.col("_r.c").alias("_c")).drop("_r")
    order = Window.partitionBy("sublan_id").orderBy(F.col("_key").asc_nulls_first(), "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = merged.withColumn("_k", F.last("_c", ignorenulls=True).over(order)).filter(F.col("_kind") == 1)

    x = F.col("_t") - inst
    partial = x - F.col("_k.start")
    excess = inst - F.col("_t")
    none = inst <= 0
    over = inst > F.col("_t")
    principal = (F.when(none, _zero())
                 .when(over, F.col("_tp") + F.when(~F.col("_newest_interest"), excess).otherwise(_zero()))
                 .otherwise(F.col("_tp") - F.col("_k.pp") - F.when(~F.col("_k.is_interest"), partial).otherwise(_zero())))
    interest = (F.when(none, _zero())
                .when(over, F.col("_ti") + F.when(F.col("_newest_interest"), excess).otherwise(_zero()))
                .otherwise(F.col("_ti") - F.col("_k.ip") - F.when(F.col("_k.is_interest"), partial).otherwise(_zero())))
    start_n = F.when(none, F.lit(None)).when(over, F.col("_newest_n")).otherwise(F.col("_k.n"))
    return merged.withColumns({
        "closing_instalment_principal": _cents(principal),
        "closing_instalment_interest": _cents(interest),
        "dpd_start": F.when(none, F.lit(None).cast("date")).when(over, F.col("_newest_day"))
        .otherwise(F.col("_k.day")),
        "dpd_days": F.coalesce(F.col("_n") - start_n, F.lit(0)).cast("int"),
    })


def openings(d: DataFrame) -> DataFrame:
    """Yesterday's closings, knocked-off amounts and the values two days ahead (for grace)."""
    w = _w()

    def prev(c: str) -> Column:
        return F.coalesce(F.lag(c, 1).over(w), _zero())

    d = d.withColumns({
        "closing_all_dues": F.col("closing_dues_account"),
        "closing_primary_dues": _cents(F.col("closing_dues_account") - F.col("closing_penalty_dues")
                                     - F.col("closing_eom_adjustment") - F.col("closing_instalment")),
    })
    d = d.withColumns({
        "opening_penalty_dues": _cents(prev("closing_penalty_dues")),
        "opening_eom_adjustment": _cents(prev("closing_eom_adjustment")),
        "opening_instalment": _cents(prev("closing_instalment")),
        "opening_instalment_principal": _cents(prev("closing_instalment_principal")),
        "opening_instalment_interest": _cents(prev("closing_instalment_interest")),
        "opening_primary_dues": _cents(prev("closing_primary_dues")),
        "opening_all_dues": _cents(prev("closing_all_dues")),
    })
    deferred_k = F.when(F.col("eom_day") == 1, -F.col("opening_eom_adjustment")).otherwise(F.col("p_deferred"))
    d = d.withColumn("knocked_off", _cents(F.col("opening_all_dues") + F.col("p_inst") + F.col("p_charges")
                                         + 2 * deferred_k - F.col("closing_dues_account")))
    # Values on the day two days later (the 2nd of next month when this is a month end); in
    # the sparse spine that day is one or two rows ahead.
    target = F.date_add("obs_date", 2)

    def ahead(c: str) -> Column:
        return (F.when(F.lead("obs_date", 1).over(w) == target, F.lead(c, 1).over(w))
                .when(F.lead("obs_date", 2).over(w) == target, F.lead(c, 2).over(w)))

    return d.withColumns({f"g_{c}": ahead(c) for c in (
        "dpd_days", "closing_principal", "closing_instalment", "closing_instalment_principal",
        "closing_instalment_interest")})


def daily_state(days: DataFrame, as_of: date = LEDGER_AS_OF, legacy: bool = False,
                sparse: bool = False) -> DataFrame:
    """All daily columns. ``legacy`` applies the older rule set: no penalty waiver and three
    dues accounts. ``sparse`` evaluates only the days monthly results need."""
    d = dense_days(days, as_of, sparse)
    d = postings(d)
    d = balances(d, "dues_legacy" if legacy else "dues", use_waiver=not legacy)
    d = waterfall(d, use_waiver=not legacy)
    d = fifo(d)
    return openings(d)


def daily_from_table(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF,
                     legacy: bool = False, sparse: bool = False) -> DataFrame:
    return daily_state(loan_days(spark, tables_dir, DUES_COLUMNS, as_of, every_day=not sparse), as_of, legacy, sparse)


# --------------------------------------------------------------------------------------------
# Views of the daily state.

def daily_postings(d: DataFrame) -> DataFrame:
    return d.select(
        "sublan_id", "obs_date",
        from_cents("p_inst", 22).alias("inst"), from_cents("p_principal", 22).alias("principal"),
        from_cents("p_interest", 22).alias("interest"), from_cents("p_deferred", 22).alias("deferred"),
        from_cents("p_charges", 28).alias("charges"), from_cents("p_waiver", 22).alias("waiver"))


def daily_balances(d: DataFrame) -> DataFrame:
    return d.select("sublan_id", "obs_date", from_cents("closing_dues_account", 22).alias("closing_dues_account"),
                    from_cents("closing_principal", 22).alias("closing_principal"))


def dues_waterfall(d: DataFrame) -> DataFrame:
    return d.select("sublan_id", "obs_date", from_cents("closing_dues_account", 22).alias("closing_dues_account"),
                    *[from_cents(c, 38).alias(c) for c in (
                        "closing_penalty_dues", "closing_eom_adjustment", "closing_instalment",
                        "closing_primary_dues")],
                    from_cents("closing_all_dues", 22).alias("closing_all_dues"))


def fifo_ageing(d: DataFrame) -> DataFrame:
    return d.select("sublan_id", "obs_date", from_cents("closing_instalment_principal", 38).alias(
        "closing_instalment_principal"), from_cents("closing_instalment_interest", 38).alias(
        "closing_instalment_interest"), "dpd_start", "dpd_days")


DAILY_OBSERVATION_COLUMNS = (
    "sublan_id", "obs_date", "obs_month", "day_num", "inst", "principal", "interest", "deferred",
    "charges", "waiver", "closing_dues_account", "closing_principal", "opening_all_dues",
    "opening_penalty_dues", "opening_eom_adjustment", "opening_primary_dues", "opening_instalment",
    "opening_instalment_principal", "opening_instalment_interest", "closing_all_dues",
    "closing_penalty_dues", "closing_eom_adjustment", "closing_primary_dues", "closing_instalment",
    "closing_instalment_principal", "closing_instalment_interest", "knocked_off", "eom_moratorium",
    "moratorium_month", "dpd_start", "dpd_days",
)


def daily_observations(d: DataFrame) -> DataFrame:
    money = {
        "inst": ("p_inst", 22), "principal": ("p_principal", 22), "interest": ("p_interest", 22),
        "deferred": ("p_deferred", 22), "charges": ("p_charges", 28), "waiver": ("p_waiver", 22),
        "closing_dues_account": ("closing_dues_account", 22), "closing_principal": ("closing_principal", 22),
        "closing_all_dues": ("closing_all_dues", 22),
    }
    cols = []
    for c in DAILY_OBSERVATION_COLUMNS:
        if c in money:
            cols.append(from_cents(*money[c]).alias(c))
        elif c.startswith(("opening_", "closing_")) or c == "knocked_off":
            cols.append(from_cents(c, 38).alias(c))
        elif c == "eom_moratorium":
            cols.append(F.col("eom_day").cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return d.select(*cols)


def expand_quiet_days(d: DataFrame) -> DataFrame:
    """The dense loan x day table from the state on the sparse spine.

    Between two rows of the sparse spine every day is quiet, and the sparse rows include each
    month's first, second and last day, so a quiet stretch never leaves its month: its days
    keep the buckets, balances and ageing of the row before them, post nothing, knock off
    nothing, open with the same values they close with, and add one day past due per day when
    their month is not under moratorium.
    """
    nxt = F.lead("obs_date", 1).over(_w())
    d = d.withColumn("_to", F.coalesce(F.date_sub(nxt, 1), F.col("obs_date")))
    g = d.select("*", F.posexplode(F.sequence("obs_date", "_to")).alias("_q", "_day"))
    quiet = F.col("_q") > 0
    zero = _zero()
    flows = ("p_inst", "p_principal", "p_interest", "p_deferred", "p_charges", "p_waiver", "knocked_off")
    opened = {f"opening_{c}": f"closing_{c}" for c in (
        "penalty_dues", "eom_adjustment", "instalment", "instalment_principal", "instalment_interest",
        "primary_dues", "all_dues")}
    cols = {c: F.when(quiet, zero).otherwise(F.col(c)) for c in flows}
    cols.update({o: F.when(quiet, F.col(c)).otherwise(F.col(o)) for o, c in opened.items()})
    cols.update({
        "eom_day": F.when(quiet, F.lit(0)).otherwise(F.col("eom_day")),
        "dpd_days": F.when(F.col("dpd_start").isNull(), F.lit(0)).otherwise(
            F.col("dpd_days") + F.when(F.col("moratorium_month") == 0, F.col("_q")).otherwise(F.lit(0))).cast("int"),
    })
    g = g.withColumns(cols).drop("obs_date").withColumnRenamed("_day", "obs_date")
    return g.withColumn("day_num", (F.datediff("obs_date", "first_date") + 1).cast("int")).drop("_q", "_to")


def month_rollup_state(d: DataFrame) -> DataFrame:
    """Per loan month: openings of the first day, closings of the last, knocked-off summed,
    and the grace comparison against the 2nd of the next month."""
    first = F.min_by(F.struct("opening_all_dues", "opening_penalty_dues", "opening_primary_dues",
                              "opening_instalment"), F.col("obs_date"))
    last = F.max_by(F.struct(
        "closing_all_dues", "closing_penalty_dues", "closing_primary_dues", "closing_instalment",
        "closing_instalment_principal", "closing_instalment_interest", "dpd_days", "closing_principal",
        "g_dpd_days", "g_closing_principal", "g_closing_instalment", "g_closing_instalment_principal",
        "g_closing_instalment_interest"), F.col("obs_date"))
    m = d.groupBy("sublan_id", "obs_month").agg(
        first.alias("f"), last.alias("l"), F.sum("knocked_off").alias("knocked_off"))
    m = m.select("sublan_id", "obs_month", "f.*", "l.*", "knocked_off")
    has_g = F.col("g_dpd_days").isNotNull()
    g_better = has_g & (F.col("g_closing_instalment") < F.col("closing_instalment"))
    return m.withColumns({
        "eom_dpd_days": F.col("dpd_days"),
        "grace_dpd_days": F.when(has_g, F.least("dpd_days", "g_dpd_days")).otherwise(F.col("dpd_days")),
        "eom_closing_principal": F.col("closing_principal"),
        "grace_closing_principal": F.when(has_g, F.least("closing_principal", "g_closing_principal"))
        .otherwise(F.col("closing_principal")),
        "eom_closing_instalment_principal": F.col("closing_instalment_principal"),
        "grace_closing_instalment": F.when(g_better, F.col("g_closing_instalment")).otherwise(F.col("closing_instalment")),
        "grace_closing_instalment_principal": F.when(g_better, F.col("g_closing_instalment_principal"))
        .otherwise(F.col("closing_instalment_principal")),
        "grace_closing_instalment_interest": F.when(g_better, F.col("g_closing_instalment_interest"))
        .otherwise(F.col("closing_instalment_interest")),
    })


def rollup_columns() -> list[Column]:
    return [from_cents(c, 38).alias(c) for c in (
        "opening_all_dues", "opening_penalty_dues", "opening_primary_dues", "opening_instalment",
        "closing_all_dues", "closing_penalty_dues", "closing_primary_dues", "knocked_off")]


def month_rollup(m: DataFrame) -> DataFrame:
    *dues, knocked_off = rollup_columns()
    instalment = [from_cents(c, 38).alias(c) for c in (
        "closing_instalment", "closing_instalment_principal", "closing_instalment_interest")]
    return m.select("sublan_id", "obs_month", *dues, *instalment, F.col("eom_dpd_days").cast("int").alias("eom_dpd_days"),
                    knocked_off)


def grace_columns() -> list[Column]:
    return [
        F.col("eom_dpd_days").cast("int").alias("eom_dpd_days"),
        F.col("grace_dpd_days").cast("int").alias("dpd_days"),
        from_cents("eom_closing_principal", 22).alias("eom_closing_principal"),
        from_cents("grace_closing_principal", 22).alias("closing_principal"),
        from_cents("eom_closing_instalment_principal", 38).alias("eom_closing_instalment_principal"),
        from_cents("grace_closing_instalment", 38).alias("closing_instalment"),
        from_cents("grace_closing_instalment_principal", 38).alias("closing_instalment_principal"),
        from_cents("grace_closing_instalment_interest", 38).alias("closing_instalment_interest"),
    ]


def grace_dpd(m: DataFrame) -> DataFrame:
    return m.select("sublan_id", "obs_month", *grace_columns())


# Delinquency buckets by days past due, in order; each range is inclusive.
DPD_BUCKETS = (("Regular", 0, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90),
               ("91-120", 91, 120), ("121-150", 121, 150), ("151-180", 151, 180),
               ("181-270", 181, 270), ("271-365", 271, 365), ("366-450", 366, 450),
               ("451-540", 451, 540), ("541+", 541, None))


def bucket_index(dpd: Column) -> Column:
    expr = F.lit(len(DPD_BUCKETS) - 1)
    for i, (_, lo, hi) in reversed(list(enumerate(DPD_BUCKETS[:-1]))):
        expr = F.when(dpd <= hi, F.lit(i)).otherwise(expr)
    return expr


def bucket_name(idx: Column) -> Column:
    expr = F.lit(None).cast("string")
    for i, (name, _, _) in enumerate(DPD_BUCKETS):
        expr = F.when(idx == i, F.lit(name)).otherwise(expr)
    return expr


def dpd_buckets(grace: DataFrame) -> DataFrame:
    w = Window.partitionBy("sublan_id").orderBy("obs_month")
    g = grace.select("sublan_id", "obs_month", "dpd_days") \
        .withColumn("bucket_index", bucket_index(F.col("dpd_days")).cast("int"))
    g = g.withColumns({"dpd_bucket": bucket_name(F.col("bucket_index")),
                       "_prev_idx": F.lag("bucket_index", 1).over(w)})
    movement = (F.when(F.col("_prev_idx").isNull() | (F.col("_prev_idx") == F.col("bucket_index")), "stable")
                .when(F.col("bucket_index") > F.col("_prev_idx"), "flow")
                .when(F.col("bucket_index") == 0, "normalize")
                .otherwise("Roll Back"))
    return g.select("sublan_id", "obs_month", "dpd_days", "dpd_bucket", "bucket_index",
                    F.coalesce(bucket_name(F.col("_prev_idx")), F.lit("")).alias("previous_dpd"),
                    movement.alias("dpd_movement"))


def relevant_principal(split: DataFrame, grace: DataFrame, parts: int) -> DataFrame:
    """Closing principal of the loan's latest month whose cumulative billing is consumed.

    The latest month with ``cum_instalment <= v`` is the latest month whose suffix minimum of
    ``cum_instalment`` is ``<= v``; suffix minima rise with the month, so the lookup is one
    merge of months and probes sorted by value per loan. Months are joined and merged in ``parts`` tasks.
    """
    key = ["sublan_id", "obs_month"]
    j = split.select(*key, "cum_instalment").repartition(parts, *key).join(
        grace.select(*key, "closing_instalment", "closing_principal"), key).repartition(parts, "sublan_id")
    suffix = Window.partitionBy("sublan_id").orderBy(F.col("obs_month").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumns({
        "instalment_consumed": (F.col("cum_instalment") - F.col("closing_instalment")).cast(D38),
        "_sm": F.min("cum_instalment").over(suffix).cast(D38),
    })
    month = F.struct("obs_month", "closing_principal")
    rows = F.array(
        F.struct(F.col("_sm").alias("_key"), F.lit(0).alias("_kind"), month.alias("_m")),
        F.struct(F.col("instalment_consumed").alias("_key"), F.lit(1).alias("_kind"), F.when(F.lit(False), month).alias("_m")))
    order = Window.partitionBy("sublan_id").orderBy(F.col("_key").asc_nulls_first(), "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = j.select(*key, "instalment_consumed", F.inline(rows)) \
        .withColumn("_best", F.max("_m").over(order)).filter(F.col("_kind") == 1)
    return merged.select("sublan_id", "obs_month", "instalment_consumed",
                         F.col("_best.closing_principal").cast(D22).alias("relevant_principal"))


# --------------------------------------------------------------------------------------------
# Query entry points over a folder of tables.

def _posted_days(spark: SparkSession, tables_dir: str, as_of: date) -> DataFrame:
    return postings(dense_days(loan_days(spark, tables_dir, DUES_COLUMNS, as_of, every_day=True), as_of))


def loan_daily_postings(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Per loan and day: instalment and its parts, deferred amount, charges and waivers."""
    return daily_postings(_posted_days(spark, tables_dir, as_of))


def loan_daily_balances(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Closing dues and closing principal at the end of every day of every loan."""
    return daily_balances(balances(_posted_days(spark, tables_dir, as_of)))


def loan_dues_waterfall(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Outstanding dues per day split into penalty, deferred, instalment and primary buckets."""
    d = waterfall(balances(_posted_days(spark, tables_dir, as_of)))
    return dues_waterfall(d.withColumns({
        "closing_all_dues": F.col("closing_dues_account"),
        "closing_primary_dues": F.col("closing_dues_account") - F.col("closing_penalty_dues")
        - F.col("closing_eom_adjustment") - F.col("closing_instalment"),
    }))


def loan_fifo_ageing(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """FIFO ageing of unpaid instalments: unpaid parts, oldest unpaid due day, days past due."""
    return fifo_ageing(expand_quiet_days(daily_from_table(spark, tables_dir, as_of, sparse=True)))


def loan_daily_observations(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """The loan x day observation table (evaluated on the sparse spine, then expanded)."""
    return daily_observations(expand_quiet_days(daily_from_table(spark, tables_dir, as_of, sparse=True)))


def loan_month_rollup(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Daily buckets rolled up to loan months."""
    return month_rollup(month_rollup_state(daily_from_table(spark, tables_dir, as_of, sparse=True)))


def loan_grace_dpd(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Monthly DPD and closing principal with a one-day grace into the next month."""
    return grace_dpd(month_rollup_state(daily_from_table(spark, tables_dir, as_of, sparse=True)))


def loan_dpd_buckets(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Delinquency bucket per loan month and its movement against the previous month."""
    return dpd_buckets(grace_dpd(month_rollup_state(daily_from_table(spark, tables_dir, as_of, sparse=True))))


def loan_relevant_principal(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Principal as of the latest month whose cumulative billing has been consumed."""
    from lendlake.plans.loans.monthly import instalment_split, month_ledger

    legs = read_table(spark, tables_dir, "loan_entries")
    parts = spine_parts(legs, as_of)
    days = ledger_days(clean_ledger(legs, DUES_COLUMNS)).repartition(parts, "sublan_id")
    grace = grace_dpd(month_rollup_state(daily_state(days, as_of, sparse=True)))
    return relevant_principal(instalment_split(month_ledger(days, as_of)), grace, parts)


def dpd_roll_rates(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Roll-rate matrix: loans moving from each bucket last month to each bucket this month."""
    b = loan_dpd_buckets(spark, tables_dir, as_of)
    counts = b.groupBy("obs_month", F.col("previous_dpd").alias("from_bucket"),
                       F.col("dpd_bucket").alias("to_bucket")).agg(F.count("*").alias("loans"))
    w = Window.partitionBy("obs_month", "from_bucket")
    return counts.withColumn("share", (F.col("loans") / F.sum("loans").over(w)).cast("double"))
