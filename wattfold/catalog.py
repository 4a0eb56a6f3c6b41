"""Registry of the queries and streaming jobs exposed by the CLI."""

from wattfold.models import (
    load_shapes,
    meter_faults,
    missing_readings,
    usage_estimate,
    zone_forecast,
)
from wattfold.plans.analytics import loads, portfolio, prices
from wattfold.plans.audits import inputs as input_audits
from wattfold.plans.audits import market_data
from wattfold.plans.audits import reports as report_audits
from wattfold.plans.audits import usage as usage_audits
from wattfold.plans.metering import balancing, lineage, quality, upsert
from wattfold.plans.settlement import (
    allocations,
    closing,
    peaks,
    reports,
    resettlement,
    revisions,
    sql_access,
    stages,
)
from wattfold.plans.settlement.ledger import adjustment_ledger
from wattfold.plans.statements import alternatives, balances, export
from wattfold.streaming.costs import EnergyCostAccrual, PriceMatch
from wattfold.streaming.deduplication import DistinctReadings
from wattfold.streaming.ingest import MeterFileIngest
from wattfold.streaming.loads import CorrectedZoneLoad, PeakAlerts
from wattfold.streaming.monitors import DeliveryMonitor, MonthlyUsage, SilentMeters

QUERIES = {
    query.__name__: query
    for query in (
        reports.initial_settlement,
        reports.true_up_settlement,
        reports.utility_cost,
        peaks.peak_capacity,
        peaks.peak_capacity_sql_function,
        closing.month_close,
        closing.settlement_backfill,
        sql_access.reports_in_sql,
        revisions.true_up_restatement,
        revisions.comparison_values_merge,
        stages.active_accounts,
        stages.account_cohorts,
        stages.estimated_usage,
        stages.prorated_capacity,
        stages.capacity_charge,
        stages.billable_usage,
        stages.special_loss_derivation,
        stages.loss_adjusted_usage,
        stages.zone_hourly_usage,
        stages.settled_usage,
        stages.subzone_energy_cost,
        stages.account_usage_summary,
        stages.hourly_tariff_cost,
        stages.tariff_energy_cost,
        stages.day_ahead_energy_cost,
        stages.volumetric_adders,
        allocations.zone_energy_allocation,
        allocations.usage_pool_allocation,
        allocations.capacity_pool_allocation,
        allocations.zone_residual_distribution,
        alternatives.cent_exact_allocation,
        alternatives.capped_cost_allocation,
        alternatives.capacity_regroup_impact,
        balances.utility_cost_breakdown,
        balances.true_up_balance,
        balances.superseded_reading_impact,
        balances.savings_against_utility,
        balances.agency_statement,
        balances.price_volume_bridge,
        export.ordered_report_export,
        input_audits.input_validation,
        market_data.peak_exceptions,
        market_data.missing_rate_hours,
        market_data.ufe_exceptions,
        report_audits.bill_reconciliation,
        report_audits.dropped_account_audit,
        usage_audits.unpriced_usage_audit,
        usage_audits.uncosted_usage_audit,
        usage_audits.usage_reconciliation,
        usage_audits.double_count_audit,
        usage_audits.usage_waterfall,
        balancing.balanced_daily_usage,
        lineage.account_lineage,
        quality.reading_gaps,
        quality.reading_gap_fill,
        quality.stuck_meter_runs,
        quality.usage_spikes,
        quality.reading_lateness,
        upsert.meter_reading_upsert,
        loads.account_load_factor,
        loads.coincident_peak,
        loads.class_load_shapes,
        loads.daily_usage_trend,
        loads.approx_usage_quantiles,
        portfolio.estimate_accuracy,
        portfolio.approx_reporting_meters,
        portfolio.load_research_sample,
        prices.load_weighted_price,
        prices.carried_price_cost,
        prices.price_exposure_fit,
        prices.top_cost_hours,
        prices.agency_budget_risk,
        load_shapes.load_shape_clusters,
        load_shapes.service_class_model,
        meter_faults.meter_fault_scores,
        missing_readings.missing_reading_model,
        usage_estimate.usage_estimate_model,
        zone_forecast.zone_load_forecast,
    )
}

# These jobs operate on output published by earlier runs.
MAINTENANCE_JOBS = {
    job.__name__: job
    for job in (resettlement.resettle, resettlement.report_status, adjustment_ledger)
}

STREAMS = {
    "meter_file_ingest": MeterFileIngest,
    "stream_monthly_usage": MonthlyUsage,
    "stream_reading_dedup": DistinctReadings,
    "stream_corrected_zone_load": CorrectedZoneLoad,
    "stream_energy_cost_accrual": EnergyCostAccrual,
    "stream_price_match": PriceMatch,
    "stream_peak_alerts": PeakAlerts,
    "stream_silent_meters": SilentMeters,
    "stream_delivery_monitor": DeliveryMonitor,
}
