"""DuckDB statements of what the queries return, keyed by query name.

They are written independently of the Spark plans (dense grids, self-joins,
correlated subqueries) and run over the landed tables registered as views
under their own names.  The tests compare each query with its statement.
"""

from __future__ import annotations

from billscope.plans import (
    accounts, bills, consumption, crm, crm_links, entities, hindsight, history, master, merged, portfolio,
    quality,
)


def oracle_queries() -> dict[str, str]:
    ms = bills.MONTHLY_SPEND_SQL
    return {
        "monthly_spend": ms,
        "ingest_bills": bills.CLEAN_BILLS_SQL,
        "bill_quarantine": bills.BILL_QUARANTINE_SQL,
        "consumption_report": consumption.consumption_report_sql(ms),
        "consumption_report_pairs": consumption.consumption_report_sql(ms, with_pair_flag=True),
        "inactivity_alerts": consumption.inactivity_alerts_sql(ms),
        "spend_variation": consumption.spend_variation_sql(ms),
        "account_base": accounts.ACCOUNT_BASE_SQL,
        "negotiated_rates": accounts.NEGOTIATED_RATES_SQL,
        "billing_entities": accounts.BILLING_ENTITIES_SQL,
        "inactive_entities": accounts.INACTIVE_ENTITIES_SQL,
        "account_items": accounts.ACCOUNT_ITEMS_SQL,
        "crm_pages": crm.CRM_PAGES_SQL,
        "crm_portfolio": crm.CRM_PORTFOLIO_SQL,
        "merged_report": merged.merged_report_sql(
            consumption.consumption_report_sql(ms), accounts.ACCOUNT_BASE_SQL, crm.CRM_PORTFOLIO_SQL),
        "account_master": master.account_master_sql(crm.CRM_PAGES_SQL),
        "crm_org_merge": crm.CRM_ORG_MERGE_SQL,
        "unsummarised_bills": quality.unsummarised_bills_sql(consumption.inactivity_alerts_sql(ms)),
        "churn_observations": hindsight.CHURN_OBSERVATIONS_SQL,
        "spend_completeness": hindsight.spend_completeness_sql(ms),
        **history.history_sql(ms),
        **portfolio.portfolio_sql(ms),
        **quality.QUALITY_SQL,
        **entities.ENTITY_SQL,
        **crm_links.crm_links_sql(ms),
        "spend_restatements": quality.spend_restatements_sql(ms),
        "unbilled_accounts": entities.unbilled_accounts_sql(ms),
    }
