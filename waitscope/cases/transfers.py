"""Total wait times across transfers, where each receiving hospital resets the recorded wait."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.cases.registry import deduplicate_cases, wait_days
from waitscope.operators.chains import resolve_chains
from waitscope.operators.checkpoints import checkpoint
from waitscope.operators.selection import filter_not_null


def transfer_chain_waits(cases: DataFrame) -> DataFrame:
    """Return each transferred case's first listing and its total wait since that listing.

    A chain is ``complete`` if it reaches an original listing, ``broken`` if it references a case
    missing from the registry (it then starts at the last case found), and ``loop`` if it is cyclic.
    Only transfers take part in the iteration; original listings are joined once at the end.
    """
    transfers = checkpoint(
        deduplicate_cases(
            filter_not_null(cases, "prior_case_id"),
            "prior_case_id",
            "listed_on",
            wait_days().alias("recorded_wait_days"),
        )
    )
    resolved_chains = resolve_chains(
        transfers.select(
            F.col("case_id").alias("node"),
            F.col("prior_case_id").alias("target"),
            F.struct("case_id", "listed_on").alias("payload"),
        )
    )
    original_listings = deduplicate_cases(
        cases.filter("prior_case_id IS NULL"), "listed_on"
    ).select(
        F.col("case_id").alias("target"),
        F.struct("case_id", "listed_on").alias("original"),
    )

    is_complete = F.col("original").isNotNull()
    status = (
        F.when(is_complete, "complete")
        .when(F.col("steps").isNull(), "loop")
        .otherwise("broken")
    )
    first_listing = F.coalesce("original", "payload")
    prior_wait_days = F.datediff("listed_on", first_listing["listed_on"])
    return (
        resolved_chains.join(original_listings, "target", "left")
        .withColumnRenamed("node", "case_id")
        .join(transfers, "case_id")
        .select(
            "case_id",
            status.alias("chain_status"),
            first_listing["case_id"].alias("first_case_id"),
            first_listing["listed_on"].alias("first_listed_on"),
            (F.col("steps") - (~is_complete).cast("int"))
            .cast("int")
            .alias("transfer_count"),
            "recorded_wait_days",
            (F.col("recorded_wait_days") + prior_wait_days).alias("total_wait_days"),
        )
    )
