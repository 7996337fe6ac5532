"""Reports over the postings of the card system: reversals, instalment plans, replaced cards, unexplained differences.

Accounts compare without surrounding white space, and amounts are signed as in
the statement load.  Every report is built from grouping, joins and running
totals per account; none reads an account into one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.functions.amounts import as_amount, signed_amount
from cyclebook.functions.text import strip_padding
from cyclebook.operators.routing import transaction_route

REVERSAL_PREFIX = "ESTORNO"
INSTALMENT_PATTERN = r"(?s)^PARC ([0-9]{2})/([0-9]{2}) (?! )(.+)\z"
#: Leaves room for sums and differences of amounts.
WIDE = "decimal(36,9)"
MONEY = "decimal(38,9)"


def signed_postings(postings: DataFrame) -> DataFrame:
    """Postings with CONTA, their account, and SIGNED, their signed amount."""
    return postings.withColumns({"CONTA": strip_padding("nm_conta"),
                                 "SIGNED": signed_amount("vlr_transacao_original", "sinal_vlr_transacao")})


def reversal_matches(postings: DataFrame) -> DataFrame:
    """Pair each reversal with the earliest open charge of the opposite amount dated no later.

    Reversals and charges of one account and amount form a queue.  If the j-th
    reversal has A(j) charges no later than itself, then i + min(0, A(j) - j for all
    j <= i) charges are taken up to the i-th reversal: it finds one exactly if that
    number rises, and takes the charge of that number.  So one running minimum
    settles a queue of any length.
    """
    details = ["data_transacao", "nm_cartao", "desc_transacao"]
    usable = signed_postings(postings).dropna(subset=["CONTA", "SIGNED", *details])
    reversal = (F.col("SIGNED") < 0) & F.col("desc_transacao").startswith(REVERSAL_PREFIX)
    events = usable.filter(reversal | (F.col("SIGNED") > 0)) \
        .select("CONTA", F.abs("SIGNED").cast(MONEY).alias("AMOUNT"), (F.col("SIGNED") < 0).alias("_back"), *details)
    queue = Window.partitionBy("CONTA", "AMOUNT").orderBy("data_transacao", "_back", "nm_cartao", "desc_transacao") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumns({"_charges": F.count(F.when(~F.col("_back"), 1)).over(queue),
                                  "_reversals": F.count(F.when(F.col("_back"), 1)).over(queue)})
    short = F.min(F.when(F.col("_back"), F.col("_charges") - F.col("_reversals"))).over(queue)
    numbered = counted.withColumn("_taken", F.col("_reversals") + F.least(short, F.lit(0)))
    before = Window.partitionBy("CONTA", "AMOUNT").orderBy("_reversals")
    reversals = numbered.filter("_back").withColumn("_before", F.coalesce(F.lag("_taken").over(before), F.lit(0))) \
        .select("CONTA", "AMOUNT", F.col("data_transacao").alias("REVERSAL_DATE"), F.col("nm_cartao").alias("REVERSAL_CARD"),
                F.col("desc_transacao").alias("REVERSAL_TEXT"), F.when(F.col("_taken") > F.col("_before"), F.col("_taken")).alias("_n"))
    charges = numbered.filter("not _back") \
        .select("CONTA", "AMOUNT", F.col("_charges").alias("_n"), F.col("data_transacao").alias("CHARGE_DATE"),
                F.col("nm_cartao").alias("CHARGE_CARD"), F.col("desc_transacao").alias("CHARGE_TEXT"))
    return reversals.join(charges, ["CONTA", "AMOUNT", "_n"], "left").drop("_n")


def instalment_chains(postings: DataFrame) -> DataFrame:
    """One row per instalment plan with the numbers never billed (MISSING) and billed twice (REPEATED).

    Numbers due outside the months that the postings cover are not missing.
    """
    date = F.col("ingestion_ref_date")
    month = F.substring(date, 1, 4).cast("int") * 12 + F.substring(date, 5, 2).cast("int") - 1
    covered = postings.agg(F.min(month), F.max(month)).first()
    text = strip_padding("desc_transacao")

    def part(i: int) -> Column:
        return F.regexp_extract(text, INSTALMENT_PATTERN, i)

    lines = postings.filter(text.rlike(INSTALMENT_PATTERN)) \
        .select(strip_padding("nm_conta").alias("CONTA"), part(3).alias("STORE"), part(2).cast("int").alias("INSTALMENTS"),
                as_amount("vlr_transacao_original").alias("AMOUNT"), part(1).cast("int").alias("_k"), month.alias("_month")) \
        .filter("_k between 1 and INSTALMENTS").withColumn("_start", F.col("_month") - F.col("_k") + 1)
    plan = ["CONTA", "STORE", "INSTALMENTS", "AMOUNT", "_start"]
    # At most 99 numbers a plan are gathered, however often a line repeats.
    plans = lines.groupBy(*plan, "_k").agg(F.count(F.lit(1)).alias("_n")).groupBy(*plan).agg(
        F.sum("_n").alias("LINES"), F.collect_list("_k").alias("_billed"),
        F.sort_array(F.collect_list(F.when(F.col("_n") > 1, F.col("_k")))).alias("REPEATED"))
    low, high = F.lit(covered[0]), F.lit(covered[1])
    due = F.filter(F.sequence(F.lit(1), F.col("INSTALMENTS")), lambda k: (F.col("_start") + k - 1).between(low, high))
    start = F.format_string("%04d%02d", F.floor(F.col("_start") / 12).cast("int"), F.col("_start") % 12 + 1)
    return plans.select("CONTA", "STORE", "INSTALMENTS", "AMOUNT", start.alias("START_MONTH"), "LINES",
                        F.array_except(due, "_billed").alias("MISSING"), "REPEATED")


def card_lineage(postings: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The current card behind every replaced card, and the number of replacements on the way.

    Each step doubles how far every chain is followed.  While a chain is still open,
    some card on it closes in the next step; once none does, what is left runs in
    circles and has no current card.  ``stored`` writes a step under a name and reads it back.
    """
    signed = signed_postings(postings)
    new_card = strip_padding(F.substring("desc_transacao", len(C.CARD_REPLACED_PHRASE) + 1, 1 << 30))
    notices = signed.filter(transaction_route(F.col("desc_transacao"), F.col("SIGNED")) == C.ROUTE_REJECTED_ZERO) \
        .select("CONTA", strip_padding("nm_cartao").alias("CARTAO"), F.col("data_transacao").alias("_date"), new_card.alias("_new")) \
        .filter("CONTA <> '' and CARTAO <> '' and _new <> ''")
    replaced = stored(notices.groupBy("CONTA", "CARTAO").agg(F.max(F.struct("_date", "_new")).alias("_last"))
                      .select("CONTA", "CARTAO", F.col("_last._new").alias("NEXT_CARD")), "replaced_cards")
    # A row is open while the card it has reached was replaced itself.
    chains = replaced.select("CONTA", "CARTAO", F.col("NEXT_CARD").alias("_at"), F.lit(1).cast("long").alias("_steps"))
    open_rows, step = None, 0
    while True:
        ahead = chains.select("CONTA", F.col("CARTAO").alias("_at"), F.col("_at").alias("_next"), F.col("_steps").alias("_more"))
        chains = stored(chains.join(ahead, ["CONTA", "_at"], "left").select(
            "CONTA", "CARTAO", F.coalesce("_next", "_at").alias("_at"), (F.col("_steps") + F.coalesce("_more", F.lit(0))).alias("_steps"),
            F.col("_next").isNotNull().alias("_open")), f"card_chains_{step}")
        now, step = chains.filter("_open").count(), step + 1
        if now in (0, open_rows):
            break
        open_rows, chains = now, chains.drop("_open")
    ended = chains.filter("not _open").select("CONTA", "CARTAO", F.col("_at").alias("CURRENT_CARD"), F.col("_steps").alias("STEPS"))
    return replaced.join(ended, ["CONTA", "CARTAO"], "left")


def difference_explained(postings: DataFrame, totals: DataFrame) -> DataFrame:
    """The one or two lines that make up the difference between a statement's lines and its reported total.

    Lines are counted by amount first, and a pair is a look-up of the amount that
    is left, so no pairs of lines are formed.
    """
    account = ["CONTA", "DATA_CORTE"]
    amounts = signed_postings(postings).withColumn("DATA_CORTE", F.col("ingestion_ref_date")) \
        .filter("SIGNED is not null and CONTA is not null").groupBy(*account, F.col("SIGNED").alias("_a")).agg(F.count(F.lit(1)).alias("_n"))
    sums = amounts.groupBy(*account).agg(F.sum(F.col("_a").cast(WIDE) * F.col("_n")).cast(WIDE).alias("_sum"))
    total = (F.col("debito_total").cast(WIDE) - F.col("credito_total").cast(WIDE)).cast(WIDE)
    statements = totals.select(strip_padding("nm_conta").alias("CONTA"), F.col("ingestion_ref_date").alias("DATA_CORTE"),
                               total.alias("_total")).dropna().distinct()
    apart = statements.join(sums, account, "left") \
        .select(*account, (F.coalesce("_sum", F.lit(0)).cast(WIDE) - F.col("_total")).cast(MONEY).alias("DIFFERENCE")).filter("DIFFERENCE <> 0")
    other = amounts.select(*account, F.col("_a").alias("_b"), F.col("_n").alias("_m"))
    lines = apart.join(amounts, account, "left").withColumn("_b", (F.col("DIFFERENCE").cast(WIDE) - F.col("_a").cast(WIDE)).cast(MONEY)) \
        .join(other, [*account, "_b"], "left")
    single = F.sum(F.when(F.col("_a") == F.col("DIFFERENCE"), F.col("_n")))
    ways = F.when(F.col("_a") < F.col("_b"), F.col("_n") * F.col("_m")) \
        .when(F.col("_a") == F.col("_b"), F.floor(F.col("_n") * (F.col("_n") - 1) / 2).cast("long"))
    found = lines.groupBy(*account, "DIFFERENCE").agg(
        single.alias("_single"), F.sum(ways).alias("_pairs"), F.min(F.when(ways > 0, F.col("_a"))).alias("_least"))
    one, two = F.col("_single") > 0, F.col("_pairs") > 0
    return found.select(
        *account, "DIFFERENCE", F.when(one, 1).when(two, 2).otherwise(0).alias("LINES"),
        F.when(one, F.col("_single")).when(two, F.col("_pairs")).otherwise(0).cast("long").alias("WAYS"),
        F.when(one, F.col("DIFFERENCE")).when(two, F.col("_least")).cast(MONEY).alias("AMOUNT_1"),
        F.when(one, None).when(two, (F.col("DIFFERENCE").cast(WIDE) - F.col("_least").cast(WIDE))).cast(MONEY).alias("AMOUNT_2"))
