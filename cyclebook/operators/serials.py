"""Account serials as they were on a given day, from the history of the account master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.functions.dates import parse_compact
from cyclebook.functions.text import strip_padding

#: Microseconds of an end of validity that never comes.
NEVER = 1 << 62


def serial_at_cutoff(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """SERNO and VALID_UNTIL of the serials valid at 00:00 UTC of each invoice's cut-off.

    An as-of join without a range join: cut-offs and ends of validity of an
    account are put in one order by time, and each cut-off looks up the nearest end
    after it.  The serials of that end then come from an equi-join; several stay
    where they conflict, and an invoice without any has NULLs.
    """
    until = F.coalesce(F.unix_micros("tmp_fim_validade"), F.lit(NEVER))
    serials = history.select(F.col("cod_conta").alias("CONTA"), until.alias("_end"), F.col("tmp_fim_validade").alias("VALID_UNTIL"),
                             F.col("cod_conta_origem").try_cast("decimal(38,9)").alias("SERNO")).distinct()
    wanted = invoices.select(strip_padding("nm_conta").alias("CONTA"), F.col("ingestion_ref_date").alias("DATA_CORTE")).distinct()
    times = wanted.select("CONTA", "DATA_CORTE", F.unix_micros(parse_compact("DATA_CORTE").cast("timestamp")).alias("_at"),
                          F.lit(None).cast("long").alias("_end")) \
        .unionByName(serials.select("CONTA", F.lit(None).cast("string").alias("DATA_CORTE"), F.col("_end").alias("_at"), "_end").distinct())
    later = Window.partitionBy("CONTA").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    found = times.withColumn("_end", F.min("_end").over(later)).filter("DATA_CORTE is not null").select("CONTA", "DATA_CORTE", "_end")
    same = found["CONTA"].eqNullSafe(serials["CONTA"]) & (found["_end"] == serials["_end"]) & found["CONTA"].isNotNull()
    return found.join(serials, same, "left").select(found["CONTA"], "DATA_CORTE", "SERNO", "VALID_UNTIL")
