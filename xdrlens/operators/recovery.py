"""Recovering subscriber numbers that a record lacks from other records of the same SIM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.operators.joins import hot_keys, split_hot_join
from xdrlens.schema import KEY


def recover_numbers(sessions: DataFrame, keep: Callable[[DataFrame, str], DataFrame], sim: str = "imsi", row_id: str = "session_id", status: str = "status") -> DataFrame:
    """Fill NULL subscriber numbers from the record's SIM, and add ``status``.

    A number is taken if all records of the SIM that have one agree on it (``recovered``).  It stays
    NULL if they name several (``ambiguous``) or none (``unknown``); present numbers are ``given``.

    Each SIM is summed up by its smallest and largest number, which tasks merge before the
    shuffle.  Only records that lack a number join this summary, which ``keep`` stores and reads
    back; SIMs with many such records are dealt out.
    """
    columns = [c for c in sessions.columns if c != status]
    lacks = F.col(KEY).isNull()
    sims = sessions.where(F.col(sim).isNotNull()).groupBy(sim).agg(F.min(KEY).alias("__low"), F.max(KEY).alias("__high"), F.count_if(lacks).alias("__lacking"))
    sims = keep(sims.where("__lacking > 0"), "sims")
    total = sims.agg(F.sum("__lacking")).first()[0] or 0
    found = split_hot_join(sessions.where(lacks & F.col(sim).isNotNull()), sims, sim, hot_keys(sims, sim, "__lacking", int(total)), row_id)
    agreed = F.col("__low") == F.col("__high")
    found = found.withColumn(status, F.when(agreed, "recovered").when(F.col("__low").isNotNull(), "ambiguous").otherwise("unknown"))
    found = found.withColumn(KEY, F.when(agreed, F.col("__low"))).select(*columns, status)
    as_they_are = sessions.where(~lacks | F.col(sim).isNull()).withColumn(status, F.when(lacks, "unknown").otherwise("given"))
    return as_they_are.select(*columns, status).unionByName(found)
