"""Registry of jobs that can be run by name, grouped by business area."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lakemart.plans.ad_hoc import ad_hoc_query
from lakemart.plans.app_logs.behaviour import (
    client_event_properties,
    client_sessions,
    client_wifi_list_extract,
)
from lakemart.plans.app_logs.extraction import (
    client_event_detail,
    client_log_field_extract,
    client_log_validation,
)
from lakemart.plans.app_logs.funnel import client_checkout_funnel
from lakemart.plans.dimensions.compaction import changelog_compaction
from lakemart.plans.dimensions.cutover import passenger_snapshot_cutover
from lakemart.plans.dimensions.drivers import (
    driver_daily_increment,
    driver_dimension_daily,
    driver_hourly_full,
    driver_snapshot_chain,
)
from lakemart.plans.dimensions.history import (
    driver_history_maintain,
    driver_service_time_daily,
    passenger_history_at,
    passenger_history_build,
    passenger_history_changes,
)
from lakemart.plans.dimensions.passengers import (
    passenger_dimension_daily,
    passenger_hourly_full,
    passenger_snapshot_merge,
    passenger_snapshot_upsert,
    snapshots_to_increments,
)
from lakemart.plans.dimensions.referrals import passenger_invite_chains
from lakemart.plans.ingestion import (
    extract_changed_rows,
    extract_table,
    land_changes,
    promote_table,
)
from lakemart.plans.loans.arrears import collections_daily, portfolio_overdue_backfill
from lakemart.plans.loans.borrowers import (
    borrower_contact_groups,
    borrowers_funded_twice,
    repeat_loan_violations,
)
from lakemart.plans.loans.default_model import first_payment_default_model
from lakemart.plans.loans.marts import (
    loan_borrower_daily,
    loan_detail_from_snapshot,
    loan_funnel_weekly,
    loan_period_cube,
)
from lakemart.plans.loans.nightly import loan_mart_nightly_run
from lakemart.plans.loans.operations import loan_operations_report
from lakemart.plans.loans.reports import (
    loan_calendar_fill,
    loan_report_daily,
    loan_report_formatted,
    loan_report_monthly,
    salesperson_ranking,
)
from lakemart.plans.loans.risk import (
    contract_overdue_status,
    current_delinquency,
    first_payment_delinquency,
    loan_vintage,
    overdue_principal_rate,
    portfolio_overdue,
)
from lakemart.plans.loans.schedules import repayment_plan_check, repayment_schedule
from lakemart.plans.loans.vehicles import vehicle_loan_review_funnel, vehicle_loan_wide
from lakemart.plans.quality.inputs import (
    changelog_arrival_audit,
    key_uniqueness_check,
    partition_gaps,
)
from lakemart.plans.quality.passengers import (
    migration_parity,
    publish_with_checks,
    snapshot_growth,
    source_count_reconcile,
)
from lakemart.plans.rides.activity import (
    dispatch_funnel_daily,
    passenger_activity_monthly,
    passenger_retention_cohorts,
    ride_duration_percentiles,
)
from lakemart.plans.rides.driver_accounts import (
    driver_repayment_daily,
    driver_rewards_daily,
)
from lakemart.plans.rides.driver_balances import driver_balance_daily
from lakemart.plans.rides.estimates import (
    active_passengers_rolling_approx,
    passenger_cube_approx,
)
from lakemart.plans.rides.fare_model import ride_fare_estimate_model
from lakemart.plans.rides.finance import (
    online_revenue_daily,
    platform_take_daily,
    revenue_reaggregate,
    ride_finance_monitor,
)
from lakemart.plans.rides.first_rides import passenger_first_rides
from lakemart.plans.rides.fraud import ride_fraud_sign_quality, ride_fraud_suspects
from lakemart.plans.rides.nightly import ride_mart_nightly_run
from lakemart.plans.rides.orders import (
    ride_driver_state_at_order,
    ride_order_detail,
    ride_order_dispatch,
    ride_order_lifecycle,
    ride_order_wide,
)
from lakemart.plans.rides.passenger_cube import (
    passenger_cube_backfill,
    passenger_cube_daily,
    passenger_cube_with_fraud,
)
from lakemart.plans.rides.summary import ride_order_summary
from lakemart.plans.rides.supply import driver_supply_from_source
from lakemart.plans.wallet.localization import wallet_localize_by_country
from lakemart.plans.wallet.orders import (
    active_accounts_daily,
    ledger_sharded_latest_state,
    wallet_increments_to_full,
    wallet_snapshot_as_of,
)
from lakemart.plans.wallet.reconciliation import (
    ledger_reconcile_daily,
    ledger_reconcile_hourly,
    topup_reconcile_daily,
    wallet_reconcile_orders,
)
from lakemart.streaming.app_events import stream_client_events
from lakemart.streaming.changelogs import (
    stream_changelog_landing,
    stream_latest_state,
    stream_snapshot_upsert,
)
from lakemart.streaming.commission import stream_platform_take
from lakemart.streaming.order_counts import stream_hourly_order_counts

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        extract_table,
        extract_changed_rows,
        land_changes,
        promote_table,
    ),
    "Rides": (
        passenger_activity_monthly,
        passenger_retention_cohorts,
        dispatch_funnel_daily,
        ride_duration_percentiles,
        driver_rewards_daily,
        driver_repayment_daily,
        driver_balance_daily,
        passenger_cube_approx,
        active_passengers_rolling_approx,
        ride_fare_estimate_model,
        online_revenue_daily,
        platform_take_daily,
        ride_finance_monitor,
        revenue_reaggregate,
        ride_fraud_suspects,
        ride_fraud_sign_quality,
        ride_mart_nightly_run,
        driver_supply_from_source,
        ride_order_detail,
        ride_order_summary,
        ride_order_wide,
        ride_order_dispatch,
        ride_order_lifecycle,
        ride_driver_state_at_order,
        passenger_first_rides,
        passenger_cube_backfill,
        passenger_cube_daily,
        passenger_cube_with_fraud,
    ),
    "Driver and passenger tables": (
        changelog_compaction,
        driver_hourly_full,
        driver_dimension_daily,
        driver_daily_increment,
        driver_snapshot_chain,
        passenger_history_build,
        passenger_history_at,
        passenger_history_changes,
        driver_history_maintain,
        driver_service_time_daily,
        passenger_hourly_full,
        passenger_dimension_daily,
        passenger_snapshot_merge,
        passenger_snapshot_upsert,
        passenger_snapshot_cutover,
        snapshots_to_increments,
        passenger_invite_chains,
    ),
    "Loans": (
        collections_daily,
        portfolio_overdue_backfill,
        borrowers_funded_twice,
        repeat_loan_violations,
        borrower_contact_groups,
        first_payment_default_model,
        loan_detail_from_snapshot,
        loan_borrower_daily,
        loan_funnel_weekly,
        loan_period_cube,
        loan_mart_nightly_run,
        loan_operations_report,
        loan_report_daily,
        loan_report_monthly,
        loan_report_formatted,
        loan_calendar_fill,
        salesperson_ranking,
        contract_overdue_status,
        portfolio_overdue,
        current_delinquency,
        first_payment_delinquency,
        loan_vintage,
        overdue_principal_rate,
        repayment_schedule,
        repayment_plan_check,
        vehicle_loan_wide,
        vehicle_loan_review_funnel,
    ),
    "Wallet": (
        wallet_localize_by_country,
        wallet_increments_to_full,
        wallet_snapshot_as_of,
        ledger_sharded_latest_state,
        active_accounts_daily,
        topup_reconcile_daily,
        ledger_reconcile_hourly,
        ledger_reconcile_daily,
        wallet_reconcile_orders,
    ),
    "App logs": (
        client_sessions,
        client_event_properties,
        client_wifi_list_extract,
        client_event_detail,
        client_checkout_funnel,
        client_log_field_extract,
        client_log_validation,
    ),
    "Data quality": (
        key_uniqueness_check,
        partition_gaps,
        changelog_arrival_audit,
        snapshot_growth,
        source_count_reconcile,
        migration_parity,
        publish_with_checks,
    ),
    "Streams": (
        stream_client_events,
        stream_changelog_landing,
        stream_latest_state,
        stream_snapshot_upsert,
        stream_platform_take,
        stream_hourly_order_counts,
    ),
    "Anything else": (ad_hoc_query,),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
