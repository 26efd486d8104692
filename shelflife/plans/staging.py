"""Write each rule's deletion candidates to a staging table for review before a purge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp

from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.accounts import stale_accounts
from shelflife.rules.communities import closed_contacts
from shelflife.rules.readings import deletable_readings
from shelflife.sources.warehouse import Warehouse

STAGED_READINGS = "staged_readings"
STAGED_ACCOUNTS = "staged_accounts"
STAGED_COMMUNITIES = "staged_communities"

# The reasons recorded with staged contacts.
ACCOUNT_STAGING_REASON = (
    "No activity for > {years} years, definitive move-out date exists"
)
COMMUNITY_STAGING_REASON = "Marked as closed/zy with no recent activity or legal holds"


def _write_staging_table(
    warehouse: Warehouse, table_name: str, df: DataFrame, confirm: bool
) -> DataFrame:
    with warehouse.change(confirm) as txn:
        timestamped_df = df.withColumn("created_at", localtimestamp())
        return txn.replace(table_name, timestamped_df).drop("created_at")


def stage_old_readings(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Overwrite the readings staging table with old readings that were never billed."""
    deletable_df = deletable_readings(warehouse, policy)
    candidates_df = deletable_df.select(
        "reading_id", "date_imported", "logical_unit_id"
    )
    return _write_staging_table(warehouse, STAGED_READINGS, candidates_df, confirm)


def stage_stale_accounts(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Overwrite the accounts staging table with former residents who have no recent activity."""
    reason = lit(ACCOUNT_STAGING_REASON.format(years=policy.account_years))
    candidates_df = stale_accounts(warehouse, policy).withColumn("reason", reason)
    return _write_staging_table(warehouse, STAGED_ACCOUNTS, candidates_df, confirm)


def stage_closed_communities(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Overwrite the communities staging table with closed communities no longer in use."""
    candidates_df = closed_contacts(warehouse, policy).select(
        "contact_id",
        col("company_name").alias("community_name"),
        col("last_updated_on").alias("closed_date"),
        lit(COMMUNITY_STAGING_REASON).alias("reason"),
    )
    return _write_staging_table(warehouse, STAGED_COMMUNITIES, candidates_df, confirm)
